"""Small helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    flatten,
    lit,
    struct,
    transform,
    xxhash64,
)

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def coalesce_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def coalesce_zero(number: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def flatten_arrays(arrays: Column) -> Column:
    """Flatten an array of arrays, treating null arrays as empty."""
    return coalesce(flatten(array_compact(arrays)), array())


def hash_prefixed_keys(*keys: ColumnLike) -> list[ColumnLike]:
    """Prefix grouping or window keys with their hash to speed up sorting.

    Spark sorts on the first eight bytes of the first key and compares whole rows only on a tie.
    Database names and labels share common prefixes, so without the hash every comparison is a tie.
    """
    return [xxhash64(*keys).alias("_hash"), *keys]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside lambda functions, so an expensive array
    referenced twice there would be built twice.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))
