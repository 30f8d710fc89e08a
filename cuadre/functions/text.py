"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_chars(c: Column, chars: str) -> Column:
    """Remove every character of ``chars`` from both ends (a character set, not a prefix)."""
    return F.btrim(c, F.lit(chars))


def ordered_list(order_by: list[Column], value: Column, times: Column) -> Column:
    """Aggregate: ``value`` of every row of the group in ``order_by`` order, beside how many ``times`` it counts.

    Repeats are kept and nulls skipped. ``spelled_out`` makes a text of it.
    """
    packed = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order_by)], value.alias("v"), times.cast("int").alias("n"))
    present = F.collect_list(F.when(value.isNotNull(), packed))
    return F.transform(F.array_sort(present), lambda x: F.struct(x["v"].alias("v"), x["n"].alias("n")))


def spelled_out(values: Column, sep: str = ",") -> Column:
    """The values of an ``ordered_list`` joined by ``sep``, each as often as it counts; null when there is none."""
    texts = F.transform(values, lambda x: F.concat(F.repeat(F.concat(x["v"], F.lit(sep)), x["n"] - 1), x["v"]))
    return F.when(F.size(values) > 0, F.array_join(texts, sep))
