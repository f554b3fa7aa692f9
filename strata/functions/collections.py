"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_set_summary(values: Column) -> dict[str, Column]:
    """Aggregate expressions over ``values``: the sorted distinct non-NULL values,
    their count, and the first and last element (NULL when there are none).

    ``collect_set`` merges partial sets map-side, so a very frequent group key
    does not ship its raw rows through the shuffle.
    """
    arr = F.array_sort(F.collect_set(values))
    return {
        "set": arr,
        "size": F.size(arr).cast("int"),
        "first": F.try_element_at(arr, F.lit(1)),
        "last": F.try_element_at(arr, F.lit(-1)),
    }


def append_item(arr: Column, item: Column) -> Column:
    """The array with ``item`` added at the end."""
    return F.array_append(arr, item)


def first_item(arr: Column) -> Column:
    """First element, NULL for an empty array."""
    return F.try_element_at(arr, F.lit(1))


def last_item(arr: Column) -> Column:
    """Last element, NULL for an empty array."""
    return F.try_element_at(arr, F.lit(-1))


def distinct_items(arr: Column) -> Column:
    return F.array_distinct(arr)


def squared_items(arr: Column) -> Column:
    """Each element multiplied by itself (a higher-order function, no UDF)."""
    return F.transform(arr, lambda x: x * x)


def with_field(record: Column, name: str, value: Column) -> Column:
    """The struct with one field added or replaced."""
    return record.withField(name, value)


def field_of(record: Column, name: str) -> Column:
    return record.getField(name)


def map_with(m: Column, key: Column, value: Column) -> Column:
    """The map with ``key`` set to ``value`` (replacing an existing entry)."""
    kept = F.map_filter(m, lambda k, _: k != key)
    return F.map_concat(kept, F.create_map(key, value))
