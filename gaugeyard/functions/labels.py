"""Labels: the canonical string form of a tag set, which identifies a series within its table."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    map_entries,
    replace,
    sort_array,
    transform,
    when,
    xxhash64,
)

from gaugeyard.functions.columns import ColumnLike, coalesce_empty

# Characters to escape in keys and values. The backslash must come first to avoid double escaping.
ESCAPED_CHARS = "\\,="


def label(tags: ColumnLike, keep_empty: bool = False) -> Column:
    """Format a map as comma-separated ``key=value`` pairs, sorted by key.

    Null and empty values are omitted unless ``keep_empty`` is set, because stored rows do not
    distinguish an empty tag from a missing one.
    """

    def format_pair(pair: Column) -> Column:
        text = concat(
            _escape(pair["key"]), lit("="), _escape(coalesce_empty(pair["value"]))
        )
        return text if keep_empty else when(pair["value"] != "", text)

    return coalesce_empty(
        array_join(transform(sort_array(map_entries(tags)), format_pair), ",")
    )


@cache
def as_label(name: str, keep_empty: bool = False) -> Column:
    """Format the map column ``name`` as a label, keeping the column name."""
    return label(name, keep_empty).alias(name)


def non_empty_pairs(tags: ColumnLike) -> Column:
    """Return the entries with non-empty values as a sorted, non-null array of (key, value)."""
    non_empty = F.filter(map_entries(tags), lambda pair: pair["value"] != "")
    return coalesce(sort_array(non_empty), array())


def fingerprint(*cols: ColumnLike) -> list[Column]:
    """Return a 128-bit hash of ``cols`` as two columns, for use as a grouping or join key.

    It costs half as much to compute as a label and is far smaller to shuffle. The probability of
    any collision among a trillion distinct inputs is about 1e-15.
    """
    return [xxhash64(lit(seed), *cols) for seed in (1, 2)]


def _escape(text: Column) -> Column:
    for char in ESCAPED_CHARS:
        text = replace(text, lit(char), lit("\\" + char))
    return text
