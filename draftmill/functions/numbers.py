"""Numeric string parsing and small arithmetic helpers."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, replace, when

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)

# Reported differences are rounded to this many decimal places so that floating-point noise cannot break a tie.
REPORTED_DECIMALS = 6


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number such as ` .45` or `1e3` as a double. Returns null for anything else."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(DECIMAL_PATTERN), finite_value)


def printed_number(text: Column) -> Column:
    """Parse text like `decimal_number`, allowing commas as thousands separators."""
    return decimal_number(replace(text, lit(",")))


def whole_number(number: Column) -> Column:
    """Cast a double to a 32-bit integer. Returns null if it has a fractional part or overflows."""
    return when(number % 1 == 0, number.try_cast("int"))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right. Returns null if any value is null."""
    return reduce(operator.add, columns)


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, added in the given order for floating-point reproducibility."""
    return sum_columns(col(name) * float(weight) for name, weight in weights.items())


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def round_for_report(value: Column) -> Column:
    """Round to the precision that reports use for comparison and display."""
    return F.round(value, REPORTED_DECIMALS)
