"""Mixing sources to target weights by capped water-filling and seeded sampling.

A source's target is its weight's share of all words, but at most ``max_repeats`` times its own
words; what a capped source leaves over goes to the others by weight until no target is above
its cap. Documents are then taken whole, as often as the target holds the source, and a seeded
part of them once more, so that the words taken come near the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.shared import WORD, written

#: Slices of the seeded order of a source's documents. Only the slice in which the target is met is sorted.
SLICES = 1024


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by code point, a null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    return (docs.select(F.col(source).cast("string").alias("source")).distinct()
            .select("source", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights)).alias("weight")))


def targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """(source, weight, source_size) with a ``target`` of words for each source.

    The level is the number of words for each unit of weight. Capping a source raises it for the
    others; it is final when it caps no further source.
    """
    cap = F.col("source_size") * max_repeats
    level, capped, total = 0.0, -1, None
    while True:
        over = F.col("weight") * level >= cap
        row = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(over, cap)).alias("held"),
                          F.sum(F.when(~over, F.col("weight"))).alias("free"), F.count(F.when(over, 1)).alias("capped")).first()
        total = total or float(row["total"] or 0)
        if row["capped"] == capped or not row["free"]:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap) if row["free"] else cap)
        capped, level = row["capped"], (total - float(row["held"] or 0)) / row["free"]


def mix_plan(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
             max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    ``weights`` is (source, weight) with each source once; a source without weight isn't taken. A
    null source is a source like any other. Texts without words have size 0 and are never taken.
    The same rows and seed give the same plan; repeated rows share one decision but for the last
    document taken.
    """
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    order = F.xxhash64(F.lit(seed), F.col(id).cast("string"))
    rows = written(docs.select(
        F.col(id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("size"), order.alias("draw"))
        .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")), "mix-sizes")
    slices = written(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "mix-slices")
    weights = weights.select(F.col("source").alias("to"), F.col("weight").cast("double").alias("weight"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    sizes = written(sizes.join(weights, F.col("source").eqNullSafe(F.col("to")), "left").drop("to").fillna(0.0, "weight"), "mix-sources")
    plan = targets(sizes, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.select(key.alias("key"), "source_size", "target", F.floor(repeats).alias("whole"),
                       ((repeats - F.floor(repeats)) * F.col("source_size")).alias("part"))
    before = F.coalesce(F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = written(slices.select(key.alias("key"), "slice", "slice_size", before.alias("before")).join(plan, "key"), "mix-plan")

    rows = rows.select("*", key.alias("key")).join(plan, ["key", "slice"])
    whole_slice = F.col("before") + F.col("slice_size") <= F.col("part")
    split = ~whole_slice & (F.col("before") < F.col("part"))
    result = lambda more: ("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0).alias("copies"))
    reached = F.col("before") + F.sum("size").over(
        Window.partitionBy("key", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.where(~split).select(*result(whole_slice.cast("int")))
            .unionByName(rows.where(split).select("*", reached.alias("reached"))
                         .select(*result((F.col("reached") - F.col("size") / 2 <= F.col("part")).cast("int")))))


def mix_documents(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  max_repeats: float = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, with the columns it came with.

    Rows that repeat an id are each taken as often as the plan takes that id at least once.
    """
    plan = (mix_plan(docs, weights, id, text, source, max_repeats, seed)
            .groupBy(F.col("doc_id").alias("_mixed")).agg(F.max("copies").cast("int").alias("_copies")))
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    taken = plain.join(plan, plain[names[docs.columns.index(id)]].eqNullSafe(F.col("_mixed"))).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(F.col(n).alias(was) for n, was in zip(names, docs.columns)))
