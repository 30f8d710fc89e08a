"""Near-duplicate texts: MinHash bands propose, odd sketches sift, full shingle sets decide.

Texts with equal sets of shingles are one class from the start. Classes that share a band of
MinHash values meet in a bucket; a bucket is compared in blocks of bounded size inside tasks, so
no list of pairs is ever written. An odd sketch holds the parities of a text's MinHash samples,
and the bits in which two sketches differ tell how much the texts do. Only classes with a close
sketch in their bucket bring their full sets, from which links are confirmed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import written
from cuadre.llm.words import hashed_words, mix, small_batches
from cuadre.operators.graph import least_reachable

BANDS, ROWS, SKETCH_BITS = 32, 6, 512
#: Members of a bucket in one block; two blocks meet in a task.
BLOCK = 1024
#: Bits of the map by which tasks pick out the documents that need full sets: 2 MB at any size.
PICK_BITS = 1 << 24

_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**63, BANDS * ROWS, np.uint64)
_TIMES = _RANDOM.integers(0, 2**62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted hashes; a shorter text is one run, one without words none."""
    words, first = hashed_words(texts)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        own, n = words[a:b], min(width, b - a)
        runs = own[: len(own) - n + 1] + np.uint64(n)
        for k in range(1, n):
            runs = mix(runs) + own[k : len(own) - n + 1 + k]
        out.append(np.unique(runs))
    return out


def _far_bits(similarity: float) -> int:
    """The most bits in which the sketches of texts that alike differ, but for one pair in a hundred thousand."""
    samples = BANDS * ROWS
    differ = 2 * samples * (1 - similarity) + 4.3 * 2 * math.sqrt(samples * similarity * (1 - similarity))
    mean = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differ)
    return int(mean + 2 * math.sqrt(mean * 0.5))


def _sketch(width: int):
    def run(batches):
        for batch in small_batches(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            n, all_runs = len(full), np.concatenate([*sets, np.zeros(0, np.uint64)])
            starts = np.concatenate([[0], np.cumsum(sizes[full])])[:-1].astype(np.int64)
            bands, sketch = np.zeros((n, BANDS), np.uint64), np.zeros((n, SKETCH_BITS), bool)
            one, two = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
            if n:
                for j in range(BANDS * ROWS):
                    least = np.minimum.reduceat((all_runs ^ _FLIP[j]) * _TIMES[j], starts)
                    bands[:, j // ROWS] = mix(bands[:, j // ROWS] + least + np.uint64(j))
                    sketch[np.arange(n), (mix(least + np.uint64(j)) % np.uint64(SKETCH_BITS)).astype(np.int64)] ^= True
                one[full] = np.add.reduceat(mix(all_runs), starts)
                two[full] = np.add.reduceat(mix(all_runs ^ _FLIP[0]), starts)
            lists = lambda flat, each: pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, each, 0))]).astype(np.int32)), pa.array(flat.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists(bands, BANDS),
                 lists(np.packbits(sketch, axis=1, bitorder="little").view(np.uint64), SKETCH_BITS // 64)],
                ["doc_id", "n_shingles", "one", "two", "bands", "sketch"])
    return run


def _blocks(batches):
    """Tables that each hold the rows of one ``block``; the rows come sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        key = table.column("block").to_numpy()
        edges = np.flatnonzero(key[1:] != key[:-1]) + 1
        start = 0
        for end in edges:
            yield table.slice(start, end - start)
            start = end
        held = table.slice(start)
    if held and held.num_rows:
        yield held


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, width)


def _close(far: int):
    """Of each block, the members that have another with a close sketch."""
    def run(batches):
        for table in _blocks(batches):
            if table.num_rows > 1:
                sketches = _matrix(table.column("sketch"), SKETCH_BITS // 64)
                near = [np.count_nonzero(np.bitwise_count(sketches ^ own).sum(1) <= far) > 1 for own in sketches]
                if any(near):
                    yield from table.select(["block", "doc_id"]).filter(pa.array(near)).combine_chunks().to_batches()
    return run


def _picked(ids: DataFrame) -> np.ndarray:
    """A map of hashed ids, of fixed size, gathered as words of 64 bits."""
    place = F.xxhash64("doc_id").bitwiseAND(PICK_BITS - 1)
    words = (ids.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(PICK_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _sets(width: int, picked: np.ndarray):
    def run(batches):
        for batch in batches:
            place = batch.column("key").to_numpy() & (PICK_BITS - 1)
            wanted = picked[place >> 6] >> (place & 63) & 1 == 1
            yield from sets_of(small_batches([batch.filter(pa.array(wanted))], "text"))

    def sets_of(batches):
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])
    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, by bitmaps over the values that several sets hold."""
    n = len(sets)
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    owner, shared = np.repeat(np.arange(n), [len(s) for s in sets]), counts[place] > 1
    owner, place, out, span = owner[shared], number[place[shared]], np.zeros((n, n), np.int64), 1 << 15
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, span):
        own = (place >= start) & (place < start + span)
        width = min(span, int(number[-1]) + 1 - start)
        bits = np.zeros((n, -(-width // 64) * 64), bool)
        bits[owner[own], place[own] - start] = True
        bits = np.packbits(bits, axis=1).view(np.uint64)
        for i in range(n):
            out[i] += np.bitwise_count(bits & bits[i]).sum(1, dtype=np.int64)
    return out


def _links(percent: int):
    """Of each block, every member that has a link, beside the least member it reaches within the block."""
    def run(batches):
        for table in _blocks(batches):
            if table.num_rows < 2:
                continue
            ids = table.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
            sets, ids = [sets[i] for i in order], ids[order]
            sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            np.fill_diagonal(linked, True)
            root, old = np.arange(len(ids)), None
            while old is None or (root != old).any():
                old, root = root, np.where(linked, root, len(ids)).min(1)
            moved = root != np.arange(len(ids))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: documents are linked from ``percent`` % of common shingles on.

    ``doc_id`` is an integer. Words are compared without the case of A-Z. ``component_id`` is the least id that links reach, the document's own
    included. Texts without words (null, empty, white space) and rows without an id link with nothing.
    Rows that repeat an id are one document if their texts agree, and linked if not.
    """
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    texts = written(docs.mapInArrow(_sketch(width), "doc_id long, n_shingles long, one long, two long, bands array<long>, sketch array<long>"), "sketches")
    classes = written(texts.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two").agg(F.min("doc_id").alias("class")), "shingle-classes")
    firsts = texts.join(classes.select(F.col("class").alias("doc_id"), "one", "two"), ["doc_id", "one", "two"], "left_semi")

    members = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.min("doc_id").alias("least"))
               .where("n > 1").groupBy("n", "who", "least").agg(F.min("bucket").alias("bucket")))  # buckets with the same members count once
    sides = F.ceil(F.col("n") / BLOCK).cast("int")
    own, other = F.pmod(F.xxhash64("doc_id", "bucket"), F.col("sides")), F.explode(F.sequence(F.lit(0), F.col("sides") - 1))
    blocks = (members.join(buckets, "bucket").withColumn("sides", sides).select("doc_id", "bucket", own.alias("i"), other.alias("j"))
              .select("doc_id", F.xxhash64("bucket", F.least("i", "j"), F.greatest("i", "j")).alias("block")))
    together = lambda rows: rows.repartition("block").sortWithinPartitions("block")
    close = written(together(blocks.join(firsts.select("doc_id", "sketch"), "doc_id"))
                    .mapInArrow(_close(_far_bits(percent / 100)), "block long, doc_id long"), "close-sketches")
    sets = (docs.where("doc_id is not null").withColumn("key", F.xxhash64("doc_id"))
            .mapInArrow(_sets(width, _picked(close.select("doc_id"))), "doc_id long, shingles binary"))
    links = together(close.join(sets, "doc_id")).mapInArrow(_links(percent), "a long, b long")

    found = least_reachable(links).withColumnRenamed("node", "class")
    classes = classes.join(found, "class", "left").select("one", "two", F.coalesce("component", "class").alias("component"))
    return (texts.select("doc_id", "n_shingles", "one", "two").join(classes, ["one", "two"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.least("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group of near-duplicates, with the columns it came with.

    Of rows that repeat the first document's id, one stays. Rows without an id or without words stay.
    """
    found = written(near_duplicates(docs, id, text, width, percent).where("n_shingles > 0 and doc_id is not null"), "near-duplicate-groups")
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct()
    repeated = found.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    names = [f"c{i}" for i in range(len(docs.columns))]
    own = names[docs.columns.index(id)]
    plain = docs.toDF(*names)
    among = lambda ids, how: plain.join(ids, F.col(own).cast("long") == F.col("_id"), how)
    kept = among(dropped.unionByName(repeated), "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(among(repeated, "left_semi").dropDuplicates([own]))
    return kept.toDF(*docs.columns)
