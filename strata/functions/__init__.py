"""Column -> Column helpers. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from strata.functions.text import normalize_email, trim_spaces, upper_text
from strata.functions.time import (
    EXACT_TIMESTAMP,
    day_of,
    hour_of,
    month_of,
    parse_date_formats,
    parse_exact_timestamp,
    yyyymmdd_key,
)
from strata.functions.numeric import (
    bonus,
    celsius_to_fahrenheit,
    fahrenheit_to_celsius,
    half_up,
    rounded_mean,
    safe_divide,
)
from strata.functions.labels import coalesce_default, score_band, value_segment
from strata.functions.collections import (
    append_item,
    distinct_items,
    field_of,
    first_item,
    last_item,
    map_with,
    sorted_set_summary,
    squared_items,
    with_field,
)

__all__ = [
    "append_item",
    "distinct_items",
    "field_of",
    "first_item",
    "last_item",
    "map_with",
    "squared_items",
    "with_field",
    "EXACT_TIMESTAMP",
    "bonus",
    "celsius_to_fahrenheit",
    "coalesce_default",
    "day_of",
    "fahrenheit_to_celsius",
    "half_up",
    "hour_of",
    "month_of",
    "normalize_email",
    "parse_date_formats",
    "parse_exact_timestamp",
    "rounded_mean",
    "safe_divide",
    "score_band",
    "sorted_set_summary",
    "trim_spaces",
    "upper_text",
    "value_segment",
    "yyyymmdd_key",
]
