"""Convert typed attribute values to the strings stored in tag and field columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    base64,
    coalesce,
    create_map,
    lit,
    map_from_entries,
    replace,
    size,
    struct,
    transform,
    when,
)

from gaugeyard.functions.columns import bind, coalesce_empty
from gaugeyard.functions.numbers import double_text

# Attribute value types, in order of precedence when several fields are set.
VALUE_TYPES = ("string", "bool", "int", "double", "bytes", "array", "kvlist")


def value_type(value: Column) -> Column:
    """Return the value's type name, or 'unset'."""
    type_names = (
        when(value[f"{name}_value"].isNotNull(), name) for name in VALUE_TYPES
    )
    return coalesce(*type_names, lit("unset"))


def value_text(value: Column) -> Column:
    """Format a value as text: numbers in decimal, bytes in base64, lists as JSON, '' if unset."""
    return coalesce(
        value["string_value"],
        value["bool_value"].cast("string"),
        value["int_value"].cast("string"),
        when(value["double_value"].isNotNull(), double_text(value["double_value"])),
        replace(base64(value["bytes_value"]), lit("\r\n")),
        value["array_value"],
        value["kvlist_value"],
        lit(""),
    )


def attribute_map(attributes: Column, drop_empty: bool = False) -> Column:
    """Convert an attribute array to a non-null string map, keeping the last value for each key.

    With ``drop_empty``, entries with an empty value are dropped first, so they neither appear nor
    overwrite an earlier value for the same key.
    """
    pairs = transform(
        attributes,
        lambda attr: struct(
            coalesce_empty(attr["key"]).alias("key"),
            value_text(attr["value"]).alias("value"),
        ),
    )
    if drop_empty:
        pairs = F.filter(pairs, lambda pair: pair["value"] != "")
    return coalesce(map_from_entries(bind(pairs, _deduplicate_keys)), create_map())


def _deduplicate_keys(pairs: Column) -> Column:
    keys, n_pairs = pairs["key"], size(pairs)
    deduplicated = F.filter(
        pairs,
        lambda pair, i: ~array_contains(F.slice(keys, i + 2, n_pairs), pair["key"]),
    )
    has_unique_keys = (n_pairs < 2) | (size(array_distinct(keys)) == n_pairs)
    return when(has_unique_keys, pairs).otherwise(deduplicated)
