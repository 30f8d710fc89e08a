"""Money and null-semantics helpers.

The exports use pandas-like comparison rules: a missing value is never equal
to anything, so ``x != v`` holds for a null ``x``. These helpers spell those
rules out with null-safe Spark predicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.schemas import AMOUNT, TOTAL


def amount(c: Column) -> Column:
    """Cast to the reconciled amount type, decimal(24,6)."""
    return c.cast(AMOUNT)


def total(c: Column) -> Column:
    """Cast to the report total type, decimal(38,6)."""
    return c.cast(TOTAL)


def is_exactly(c: Column, value) -> Column:
    """True only when ``c`` equals ``value``; a null is never equal."""
    return c.eqNullSafe(F.lit(value))


def is_not(c: Column, value) -> Column:
    """True unless ``c`` equals ``value``; a null counts as different."""
    return ~c.eqNullSafe(F.lit(value))


def in_set(c: Column, values) -> Column:
    """Membership that is false, not null, for a null value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def sum_or_zero(c: Column) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))
