"""The highest-scoring documents for each of a set of queries, by words in common.

A document's impact for a word grows with the word's frequency there. Its sketch folds the
impacts into a few hashed coordinates, each the greatest of those that fall on it, so that the
sketch times a query's weights is never below the query's true score. One matrix product gives
these bounds for a batch of documents and all queries; documents are then scored exactly, the
highest bound first, until the bounds fall below the worst score a query still keeps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.shared import written
from cuadre.llm.words import PUNCTUATION, hashed_words, small_batches

#: Coordinates of a sketch.
SKETCH = 1024
#: Queries compared with all documents in one pass; their words are the only ones a task holds.
BLOCK = 4096
#: Documents a query scores before it looks at its bounds again.
STEP = 16


@dataclass(frozen=True)
class Queries:
    """The words of a block of queries in order of their hashes, and the places of each query's own words."""

    words: np.ndarray
    first: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(texts: list[list[str | None]]) -> Queries:
        """Each query's words, once each, from all of its texts."""
        own = [np.unique(hashed_words(pa.array(t, pa.string()), PUNCTUATION)[0]) for t in texts]
        flat = np.concatenate([*own, np.zeros(0, np.uint64)])
        words, places = np.unique(flat, return_inverse=True)
        return Queries(words, np.concatenate([[0], np.cumsum([len(o) for o in own])]).astype(np.int64), places)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """(words of each text, then of every query word in a text: text, place, occurrences), by text and place."""
        hashes, first = hashed_words(texts, PUNCTUATION)
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        hit = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[hit]
        keys, times = np.unique(text * max(len(self.words), 1) + at[hit], return_counts=True)
        return np.diff(first), *np.divmod(keys, max(len(self.words), 1)), times


def _count(queries: Queries):
    """One row for each query word found, with its number of documents; and one, numbered -1, of documents and words."""
    def run(batches):
        documents, size, held = 0, 0, np.zeros(len(queries.words), np.int64)
        for batch in small_batches(batches, "text"):
            sizes, _, places, _ = queries.found(batch.column("text"))
            documents, size = documents + np.count_nonzero(sizes), size + int(sizes.sum())
            held += np.bincount(places, minlength=len(held))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(held[some], documents)), pa.array(np.append(0 * some, size))],
                                         ["word", "documents", "size"])
    return run


def _best(queries: Queries, weights: np.ndarray, documents: int, size: int, top: int):
    """The ``top`` documents of a task for each query. What a query keeps carries over from batch to batch."""
    slots, n = (queries.words % np.uint64(SKETCH)).astype(np.int64), len(queries.first) - 1
    folded = np.zeros((SKETCH, n))
    np.add.at(folded, (slots[queries.places], np.repeat(np.arange(n), np.diff(queries.first))), weights[queries.places])

    def run(batches):
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]  # scores and ids
        for batch in small_batches(batches, "text", 1 << 23):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            sizes, text, places, times = queries.found(batch.column("text"))
            if not len(text):
                continue
            length = 100 - 90 + 90 * sizes * documents // size
            impacts = 1_000_000_000 * times // (1000 * times + 8 * length[text])
            keys = text * len(weights) + places
            order = np.argsort(text * SKETCH + slots[places], kind="stable")
            cells = (text * SKETCH + slots[places])[order]
            starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            sketches = np.zeros(len(ids) * SKETCH)
            sketches[cells[starts]] = np.maximum.reduceat(impacts[order], starts)
            bounds = (sketches.reshape(-1, SKETCH) @ folded).T

            for q in range(n):
                own = queries.places[queries.first[q] : queries.first[q + 1]]
                least = lambda: kept[q][0][-1] if len(kept[q][0]) == top else 1
                near = np.flatnonzero(bounds[q] >= least())
                near = near[np.argsort(-bounds[q][near], kind="stable")]
                while len(near) and bounds[q][near[0]] >= least():
                    now, near = near[:STEP], near[STEP:]
                    wanted = now[:, None] * len(weights) + own
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    scores = np.where(keys[at] == wanted, impacts[at] * weights[own], 0).sum(1)
                    scores, who = np.append(kept[q][0], scores), np.append(kept[q][1], ids[now])
                    best = np.lexsort((who, -scores))[:top]
                    best = best[scores[best] > 0]
                    kept[q] = scores[best], who[best]
        owner = np.repeat(np.arange(n), [len(scores) for scores, _ in kept])
        scores, who = (np.concatenate([k[i] for k in kept] + [np.zeros(0, np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(who), pa.array(scores)], ["query", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                     query_text: str = "text", top: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents for each query by score, then by least id.

    Words are runs of letters and digits, compared without the case of A-Z. A word's weight falls with the number
    of documents that hold it; its impact grows with its occurrences and falls with the document's length. Only
    scores above 0 count, so a query without known words has no rows. ``doc_id`` is an integer. Queries that repeat
    an id are one query with all their words; repeated documents rank side by side. Null texts have no words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).groupBy("query_id").agg(F.collect_set("text").alias("texts"))
    blocks, found = -(-queries.count() // BLOCK), None
    for block in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).orderBy("query_id").collect()
        own = Queries.of([row["texts"] for row in held])
        counts = docs.select("text").mapInArrow(_count(own), "word long, documents long, size long").groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("size").alias("size"))
        counts = {row["word"]: row for row in counts.collect()}
        documents, size = (counts[-1]["documents"], counts[-1]["size"]) if -1 in counts else (0, 0)
        weight = lambda held: math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
        weights = np.array([weight(counts[w]["documents"] if w in counts else 0) for w in range(len(own.words))], np.int64)
        names = spark.createDataFrame([(i, row["query_id"]) for i, row in enumerate(held)], f"query long, query_id {queries.schema['query_id'].dataType.simpleString()}")
        best = docs.mapInArrow(_best(own, weights, documents, size, top), "query long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")
        best = written(best, "search-results")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = queries.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return found
