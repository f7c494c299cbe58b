"""Column helpers for finite values, integer division and formatting doubles as strings."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    pmod,
    printf,
    regexp_replace,
    sequence,
    signum,
    substring_index,
    when,
)

from gaugeyard.functions.columns import ColumnLike, column

# A double is formatted without an exponent if its magnitude is in this half-open range.
PLAIN_FROM, PLAIN_BELOW = 1e-6, 1e21


def is_finite(value: ColumnLike) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), column(value))


def finite_sum(value: ColumnLike) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def double_text(value: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``1``, ``0.0005``, ``1e+21``.

    The string determines which series a point belongs to, so the double 5.0 must format the same
    as the integer 5. A cast would give ``5.0`` and ``1.0E7``, sometimes with an extra digit.
    """
    magnitude = F.abs(value)

    def format_scientific(precision: Column) -> Column:
        nearest = printf(format_string("%%.%de", F.abs(precision)), value)
        return when(precision >= 0, nearest).otherwise(_increment_last_digit(nearest))

    def format_rounded_integer(unit: Column) -> Column:
        return (bround(value.cast("bigint").cast("decimal(20,0)") / unit) * unit).cast(
            "string"
        )

    def normalize_notation(scientific: Column) -> Column:
        padded = when(
            magnitude < 1, scientific.cast("decimal(38,23)").cast("string")
        ).otherwise(scientific.cast("decimal(38,16)").cast("string"))
        is_plain = (magnitude >= PLAIN_FROM) & (magnitude < PLAIN_BELOW)
        plain = regexp_replace(padded, r"\.?0*$", "")
        return when(is_plain, plain).otherwise(regexp_replace(scientific, "e-0", "e-"))

    def find_shortest(
        precisions: Column, formatter: Callable, finish: Callable | None = None
    ) -> Column:
        def keep_first_round_trip(acc: Column, precision: Column) -> Column:
            return when(acc.cast("double") == value, acc).otherwise(
                formatter(precision)
            )

        return aggregate(
            precisions, lit(None).cast("string"), keep_first_round_trip, finish
        )

    # In this range the JVM's formatting can be off in the last digit, but a bigint is exact.
    is_large_integer = (magnitude >= 2.0**53) & (magnitude < 2.0**63)
    rounding_units = lit([10_000, 1000, 100, 10, 1])
    # Doubles are spaced twice as far apart above a power of two as below it. If the nearest string
    # with 15 decimals does not round-trip, the next one up may; the sentinel -15 selects it.
    decimal_places = concat(sequence(lit(0), lit(15)), lit([-15, 16]))
    return (
        when(is_large_integer, find_shortest(rounding_units, format_rounded_integer))
        .when(
            (magnitude > 0) & (magnitude < math.inf),
            find_shortest(decimal_places, format_scientific, normalize_notation),
        )
        .otherwise(regexp_replace(value.cast("string"), r"\.0$", ""))
    )


def _increment_last_digit(scientific: Column) -> Column:
    """Increment the last digit of a 15-decimal number in scientific notation, away from zero."""
    mantissa = substring_index(scientific, "e", 1).cast("decimal(17,15)")
    step = (signum(mantissa) * 1e-15).cast("decimal(17,15)")
    return concat_ws("e", mantissa + step, substring_index(scientific, "e", -1))
