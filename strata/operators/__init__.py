"""Generic table operators, each a DataFrame -> DataFrame function."""

from strata.operators.dedup import drop_exact_duplicates, keep_latest
from strata.operators.quality import (
    Rule,
    SchemaMismatch,
    ROUTE,
    apply_rules,
    enforce_schema,
    evolve_union,
    key_violations,
    route_by_rules,
    split_by_rules,
)
from strata.operators.merge import replace_range, snapshot_as_of, update_where, upsert_latest
from strata.operators.windows import group_total, ordered_neighbours

__all__ = [
    "ROUTE",
    "route_by_rules",
    "Rule",
    "SchemaMismatch",
    "apply_rules",
    "drop_exact_duplicates",
    "enforce_schema",
    "evolve_union",
    "group_total",
    "keep_latest",
    "key_violations",
    "ordered_neighbours",
    "replace_range",
    "snapshot_as_of",
    "split_by_rules",
    "update_where",
    "upsert_latest",
]
