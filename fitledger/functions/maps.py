"""Helpers for the parameter, metric and tag maps of runs and configurations. Null maps are treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    sort_array,
    transform,
    transform_keys,
)


def map_or_empty(map_col: Column | str) -> Column:
    return coalesce(map_col, create_map())


def drop_null_values(map_col: Column | str) -> Column:
    return map_filter(map_or_empty(map_col), lambda _, value: value.isNotNull())


def merge_maps(base: Column | str, overrides: Column | str) -> Column:
    """Merge two maps. Entries in ``overrides`` take precedence over ``base``, even if their value is null."""
    base_only = map_filter(
        map_or_empty(base),
        lambda key, _: ~map_contains_key(map_or_empty(overrides), key),
    )
    return map_concat(base_only, map_or_empty(overrides))


def prefix_keys(map_col: Column | str, prefix: str) -> Column:
    return transform_keys(
        map_or_empty(map_col), lambda key, _: concat(lit(prefix), key)
    )


def sorted_entries(map_col: Column | str) -> Column:
    """Return the entries sorted by key in code point order, so the map can be compared, grouped and hashed."""
    return sort_array(map_entries(map_col))


def format_entries(map_col: Column | str) -> Column:
    """Format the entries as ``key=value`` strings, sorted by key in code point order."""
    return transform(
        sorted_entries(map_col), lambda entry: concat(entry.key, lit("="), entry.value)
    )
