"""Packing documents into sequences of fixed length that all hold the sources in target proportions.

Every source is a queue of tokens, served by deficit round-robin: in each round a queue earns its
share of one sequence, and what it can't spend yet stays to its credit, a fraction of a token or
a piece too short to be worth a cut. So the tokens a queue has given before any round follow from
the round's number, and with them every token's place among all sequences. Tasks compute these
places for their own documents; no task packs for another, and credits carry over everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm import byte_bpe
from cuadre.llm.shared import written
from cuadre.llm.words import small_batches

#: A source with less than this share of all tokens shares a queue with others of its kind, so queues are few.
LEAST_SHARE = 0.001
#: A queue saves up until it can give this many tokens at once.
LEAST_PIECE = 64


class Queues:
    """How many tokens each queue has given before each round."""

    def __init__(self, tokens: list[int], weights: list[float], length: int, least_piece: int = LEAST_PIECE):
        self.tokens = np.array(tokens, np.int64)
        earned = length * np.array(weights, float) / sum(weights)
        self.every = np.ceil(least_piece / earned).astype(np.int64)  # rounds between two servings
        self.step = self.every * earned

    def given(self, queue, servings) -> np.ndarray:
        """Tokens that a queue gives in its first ``servings`` servings."""
        return np.minimum(self.tokens[queue], np.floor(servings * self.step[queue]).astype(np.int64))

    def serving(self, queue: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The serving that gives the token at each place of a queue."""
        out = np.floor(place / self.step[queue]).astype(np.int64)
        out -= self.given(queue, out) > place
        return out + (self.given(queue, out + 1) <= place)

    def offset(self, queue: np.ndarray, serving: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where tokens stand in the row of all sequences: after earlier rounds, and after lower queues in their own."""
        turn, out = (serving + 1) * self.every[queue], place.copy()
        for other in range(len(self.tokens)):
            now = turn - (other > queue)
            out += np.where(other == queue, 0, self.given(other, now // self.every[other]))
        return out


def _cut(start: np.ndarray, end: np.ndarray, first: np.ndarray, last: np.ndarray, mark: Callable) -> tuple[np.ndarray, ...]:
    """Cut stretches at marks number first + 1 to last: (the stretch each part is of, its mark's number, start, end)."""
    parts = last - first + 1
    owner = np.repeat(np.arange(len(start)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts) + first[owner]
    return owner, number, np.maximum(start[owner], mark(owner, number)), np.minimum(end[owner], mark(owner, number + 1))


def place_pieces(queues: Queues, queue: np.ndarray, place: np.ndarray, tokens: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(document's number, tokens before, tokens, sequence, offset there) of the pieces of documents that begin at ``place`` in their queues."""
    owner, serving, start, end = _cut(place, place + tokens, queues.serving(queue, place), queues.serving(queue, place + tokens - 1),
                                      lambda own, n: queues.given(queue[own], n))
    at = queues.offset(queue[owner], serving, start)
    new = np.ones(len(at), bool)  # servings that follow each other directly are one piece
    new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != (at + end - start)[:-1])
    owner, start, at = owner[new], start[new], at[new]
    end = end[np.append(np.flatnonzero(new)[1:], len(new)) - 1] if len(new) else end
    part, sequence, a, b = _cut(at, at + end - start, at // length, (at + end - start - 1) // length, lambda _, n: n * length)
    return owner[part], start[part] - place[owner[part]] + a - at[part], b - a, sequence, a - sequence * length


def _encode(file: str, end: int):
    def run(batches):
        part, taken = TaskContext.get().partitionId(), {}
        for batch in small_batches(batches, "text"):
            ids = [np.append(byte_bpe.encode(file, text or "", special=True), np.uint32(end)) for text in batch.column("text").to_pylist()]
            before = []
            for source, own in zip(batch.column("source").to_pylist(), ids):
                before.append(taken.get(source, 0))
                taken[source] = before[-1] + len(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array([len(own) for own in ids], pa.int64()), pa.array([own.astype("<u4").tobytes() for own in ids], pa.binary())],
                ["doc_id", "source", "part", "before", "doc_tokens", "ids"])
    return run


def _pieces(queues: Queues, length: int):
    def run(batches):
        for batch in small_batches(batches, "ids"):
            tokens = batch.column("doc_tokens").to_numpy()
            owner, start, size, sequence, offset = place_pieces(queues, batch.column("queue").to_numpy(), batch.column("place").to_numpy(), tokens, length)
            ids = batch.column("ids")
            _, bounds, data = ids.buffers()
            first = np.frombuffer(bounds, np.int32)[ids.offset]
            bounds = np.concatenate([[0], np.cumsum(4 * size)]) + first  # pieces follow each other as their documents do
            pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds.astype(np.int32)), data])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *map(pa.array, (start, size, tokens[owner], sequence, offset)), pieces],
                                             ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", length: int = 2048,
                   weights: dict[str | None, float] | None = None, end: int = 1, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): the pieces of all documents, packed without gaps.

    A document is its text's ids and then ``end``; a null or empty text is ``end`` alone. ``ids`` are a piece's
    ids as little-endian 32-bit numbers. ``weights`` are the sources' target proportions in each sequence; a
    source that it doesn't name has its share of all tokens. Rows without a source are a source of their own.
    Once a source runs out, the others share its part. Only the last sequence can be short of ``length``.
    Repeated rows are packed as often as they occur.
    """
    if any(not share > 0 for share in (weights or {}).values()):
        raise ValueError("weights must be above 0: every document is packed")
    file = byte_bpe.tokenizer_file("byte_bpe_50k.json", tokenizer_file)
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = written(docs.mapInArrow(_encode(file, end), f"doc_id {kind}, source string, part int, before long, doc_tokens long, ids binary"), "encoded-texts")

    parts = written(encoded.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "encoded-sizes")
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    named = F.col("source").isin([s for s in weights or {} if s is not None]) | (F.col("source").isNull() & F.lit(None in (weights or {})))
    large = (parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).where((F.col("tokens") >= total * LEAST_SHARE) | F.coalesce(named, F.lit(False)))
             .orderBy("source").collect())
    sizes = [row["tokens"] for row in large]
    rest = total - sum(sizes)
    shares = [(weights or {}).get(row["source"], row["tokens"] / total) for row in large]
    queues = Queues(sizes + [rest] * (rest > 0), shares + [rest / total] * (rest > 0), length) if total else Queues([1], [1.0], length)

    numbers = docs.sparkSession.createDataFrame([(i, row["source"]) for i, row in enumerate(large)], "queue int, name string")  # at most 1 / LEAST_SHARE rows and those named
    parts = (parts.join(F.broadcast(numbers), parts["source"].eqNullSafe(numbers["name"]), "left")
             .select("source", "part", "tokens", F.coalesce("queue", F.lit(len(large))).alias("queue")))
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
    sums = sums.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier("queue", "part")), F.lit(0)).alias("base"))
    starts = parts.withColumn("own", F.coalesce(F.sum("tokens").over(earlier("queue", "part", "source")), F.lit(0))).join(sums, ["queue", "part"])
    starts = written(starts.select("part", F.col("source").alias("from"), "queue", (F.col("base") + F.col("own")).alias("start")), "queue-starts")
    placed = encoded.join(starts, (encoded["part"] == starts["part"]) & encoded["source"].eqNullSafe(starts["from"]))
    return (placed.select("doc_id", "doc_tokens", "ids", "queue", (F.col("start") + F.col("before")).alias("place"))
            .mapInArrow(_pieces(queues, length), f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))
