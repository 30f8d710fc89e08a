"""Near-duplicate vectors by product quantisation, confirmed by exact cosine.

Vectors lie in the inverted list of their nearest coarse centroid, with the residual as codes of a
few subspaces. Each vector then queries its own list and those just across a border that a near
neighbour may lie behind. Table lookups bound the distance to every code, so that no close vector
is passed over, and the exact cosine of the rest decides. Lists are compared in blocks of bounded
size inside tasks; links are counted there and never written as pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.near_text import _blocks
from cuadre.llm.shared import written
from cuadre.operators.graph import least_reachable

#: Vectors of a list in one block.
BLOCK = 1024


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, and for each subspace the centroids of residuals."""

    coarse: np.ndarray
    codes: np.ndarray

    def residual_codes(self, x: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's codes, and how far the vector they stand for is from it."""
        parts = _parts(x - self.coarse[cell], self.codes)
        codes = np.stack([_nearest(p, c) for p, c in zip(parts, self.codes)], axis=1)
        off = sum(((p - c[k]) ** 2).sum(1) for p, c, k in zip(parts, self.codes, codes.T))
        return codes.astype(np.uint8), np.sqrt(off)


def _parts(x: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """The vectors' subspaces, filled with zeros to equal width."""
    width = codes.shape[0] * codes.shape[2]
    return np.split(np.pad(x, ((0, 0), (0, width - x.shape[1]))), codes.shape[0], axis=1)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * x @ centroids.T, axis=1)


def _centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; the rows come in random order."""
    out = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(x, out)
        size = np.bincount(own, minlength=k)
        total = np.stack([np.bincount(own, x[:, d], k) for d in range(x.shape[1])], axis=1)
        out[size > 0] = total[size > 0] / size[size > 0, None]
    return out


def fit_quantiser(sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Quantiser:
    """Learn from unit vectors, one in each row."""
    subspaces = min(subspaces, sample.shape[1])
    coarse = _centroids(sample, min(lists, len(sample)))
    width = -(-sample.shape[1] // subspaces)
    residual = np.pad(sample - coarse[_nearest(sample, coarse)], ((0, 0), (0, subspaces * width - sample.shape[1])))
    return Quantiser(coarse, np.stack([_centroids(p, min(codes, len(sample))) for p in np.split(residual, subspaces, axis=1)]))


def _unit(column: pa.Array, dims: int) -> np.ndarray:
    return _scaled(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims))


def _scaled(x: np.ndarray) -> np.ndarray:
    """The rows at length 1. Their greatest number is made 1 first, so that no square is lost to rounding."""
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _radius(least_cosine: float) -> float:
    """How far apart linked unit vectors can lie, with room for rounding. No neighbour is behind a border beyond it."""
    return math.sqrt(2 - 2 * least_cosine) + 1e-6


def _borders(q: Quantiser, far: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """How far each vector is from the border between its own list and every other, given squared distances to the centroids."""
    apart = np.linalg.norm(q.coarse[:, None] - q.coarse[None], axis=2) + 1e-12
    return (far - far[np.arange(len(far)), cell][:, None]) / (2 * apart[cell])


def probe_reach(q: Quantiser, sample: np.ndarray, least_cosine: float, recall: float = 0.99, most_asking: int = 2000) -> float:
    """The least distance to a border within which lists must be queried to find ``recall`` of all links.

    It is learnt from pairs of two kinds, and holds for each: the links among the sample, and, as a sample of
    a large table has few, its vectors each paired with one at just ``least_cosine``, in the direction of another
    sampled vector. These pairs vary as the table does, and lie as far apart as links can. A recall of 1 gives the radius that no link exceeds.
    """
    if recall >= 1 or len(sample) < 2:
        return _radius(least_cosine)
    asking, others = sample[:most_asking], np.roll(sample, 1, axis=0)[:most_asking]
    aside = others - (others * asking).sum(1, keepdims=True) * asking
    length = np.linalg.norm(aside, axis=1)
    some = length > 1e-6
    made = least_cosine * asking[some] + math.sqrt(1 - least_cosine**2) * aside[some] / length[some, None]
    linked, partner = np.nonzero(asking @ sample.T >= least_cosine)
    apart = linked != partner
    far = lambda x: (x**2).sum(1)[:, None] + (q.coarse**2).sum(1) - 2 * x @ q.coarse.T
    near = far(asking)
    cell = near.argmin(1)
    border = _borders(q, near, cell)
    reach = 0.0
    for first, second in ((np.flatnonzero(some), _nearest(made, q.coarse)), (linked[apart], _nearest(sample, q.coarse)[partner[apart]])):
        if len(first):
            needed = np.where(second == cell[first], 0, border[first, second])
            reach = max(reach, float(np.quantile(needed, recall, method="higher")))
    return min(reach + 1e-6, _radius(least_cosine))


def _assign(q: Quantiser, reach: float):
    """Each vector's list, and the lists that it queries: those whose border is within reach."""
    def run(batches):
        for batch in batches:
            x = _unit(batch.column("vector"), q.coarse.shape[1])
            far = ((x[:, None] - q.coarse[None]) ** 2).sum(2) if len(x) * q.coarse.size < 1 << 24 else (x**2).sum(1)[:, None] + (q.coarse**2).sum(1) - 2 * x @ q.coarse.T
            cell = far.argmin(1)
            asks = _borders(q, far, cell) <= reach
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(asks.sum(1))]).astype(np.int32)), pa.array(np.nonzero(asks)[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), lists], [*batch.schema.names, "list", "asks"])
    return run


def _compare(q: Quantiser, least_cosine: float):
    """In each block, look up each asking vector's neighbours: (vec_id, links, root), root being the least vector reached there."""
    radius = _radius(least_cosine)

    def run(batches):
        for table in _blocks(batches):
            asks = table.column("asks").to_numpy(zero_copy_only=False)
            x, ids, copies = _unit(table.column("vector").combine_chunks(), q.coarse.shape[1]), table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
            held, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
            if not len(held) or not len(asking):
                continue
            cell = np.full(len(held), table.column("list")[0].as_py())
            codes, off = q.residual_codes(x[held], cell)
            about = np.zeros((len(asking), len(held)))
            for part, centroids, own in zip(_parts(x[asking] - q.coarse[cell[0]], q.codes), q.codes, codes.T):
                about += ((part**2).sum(1)[:, None] + (centroids**2).sum(1) - 2 * part @ centroids.T)[:, own]
            linked = about <= (radius + off) ** 2
            rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            if not len(rows):
                continue
            asking, held, linked = asking[rows], held[columns], linked[np.ix_(rows, columns)]
            linked &= x[asking] @ x[held].T >= least_cosine
            linked &= ids[asking][:, None] != ids[held]
            links = linked @ copies[held]
            mine, theirs, old = ids[asking], ids[held], None
            while old is None or (old != mine).any():
                old, top = mine, np.iinfo(np.int64).max
                theirs = np.minimum(theirs, np.where(linked, mine[:, None], top).min(0))
                mine = np.minimum(mine, np.where(linked, theirs, top).min(1))
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[asking][some]), pa.array(links[some].astype(np.int64)), pa.array(mine[some])], ["vec_id", "links", "root"])
            moved = linked.any(0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[held][moved]), pa.array(np.zeros(moved.sum(), np.int64)), pa.array(theirs[moved])], ["vec_id", "links", "root"])
    return run


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = 0.93,
                 most_sample: int = 20_000, recall: float = 0.99) -> DataFrame:
    """(vec_id, n_links, component_id) for each row: vectors of one label are linked from ``least_cosine`` on.

    The quantiser learns from at most ``most_sample`` vectors, drawn by a hash of the id; every vector is indexed.
    Lists are queried as far as it takes to find ``recall`` of the links (see ``probe_reach``); 1 finds all, at the cost
    of comparing most vectors with each other.
    Vectors that are null, zero, or hold null or non-finite numbers link with nothing, nor do rows without id or
    label, or vectors of unlike length. Equal vectors are compared once and count as often as they occur.
    """
    rows = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    odd = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~F.exists("vector", odd) & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = written(rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    found = None
    for dims, n in sorted((r["dims"], r["count"]) for r in classes.groupBy(F.size("vector").alias("dims")).count().collect()):
        own = classes.where(F.size("vector") == dims)
        sample = own.select("vector").orderBy(F.xxhash64("vec_id")).limit(most_sample).toPandas()["vector"]
        x = np.stack(sample).astype(float)
        x = _scaled(x)
        q = fit_quantiser(x, lists=max(1, min(256, int(math.sqrt(n) / 4))))
        kinds = f"label {own.schema['label'].dataType.simpleString()}, vector array<double>, vec_id long, copies long, list int, asks array<int>"
        placed = written(own.mapInArrow(_assign(q, probe_reach(q, x, least_cosine, recall)), kinds), "vector-lists")
        sizes = placed.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("held"))
        asking = placed.withColumn("list", F.explode("asks"))
        asked = asking.groupBy("label", "list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asking"))
        sides = written(sizes.join(asked, ["label", "list"]), "vector-list-sizes")
        side = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        columns = lambda asks: (F.xxhash64("label", "list", "i", "j").alias("block"), "list", F.lit(asks).alias("asks"), "vec_id", "copies", "vector")
        blocks = (placed.join(sides, ["label", "list"]).withColumn("i", side("held")).withColumn("j", each("asking")).select(*columns(False))
                  .unionByName(asking.join(sides, ["label", "list"]).withColumn("j", side("asking")).withColumn("i", each("held")).select(*columns(True))))
        links = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(q, least_cosine), "vec_id long, links long, root long")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = written(found, "vector-links")
    roots = least_reachable(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("vec_id"), "component")
    classes = (classes.join(found.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(roots, "vec_id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component")))
    return (rows.withColumn("usable", usable).join(classes.withColumn("usable", F.lit(True)), ["label", "vector", "usable"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
