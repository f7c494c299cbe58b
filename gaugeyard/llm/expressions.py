"""Column expressions shared by several operators."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value, such as a small model, that is constant-folded into one literal.

    Local relations are evaluated before constant folding, so ``bind`` the value to use it in a loop.
    """
    return from_json(lit(json.dumps(value)), data_type)
