"""Toxic texts by logistic regression over hashed words, word pairs and skip-pairs.

FTRL-proximal training gives each feature its own learning rate and leaves most weights at
exactly zero, so the model is a short sorted array that ships with every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import written
from cuadre.llm.words import PUNCTUATION, hashed_words, mix, small_batches


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of feature hashes, sorted by hash, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text numbers) of all words, pairs of neighbours, and pairs with one word between."""
    words, first = hashed_words(texts, PUNCTUATION)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys, owners = [words], [owner]
    for step in (1, 2):
        same = owner[step:] == owner[:-step]
        keys.append(mix((mix(words[:-step] + np.uint64(step)) + words[step:])[same]))
        owners.append(owner[step:][same])
    return np.concatenate(keys), np.concatenate(owners)


def _known(keys: np.ndarray, owners: np.ndarray, table: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text numbers, places in the sorted table) of the features that the table has, each once for a text."""
    maybe = np.flatnonzero(sieve[(keys & np.uint64(len(sieve) - 1)).astype(np.int64)])
    at = np.minimum(np.searchsorted(table, keys[maybe]), max(len(table) - 1, 0))
    hit = table[at] == keys[maybe] if len(table) else np.zeros(0, bool)
    both = np.unique(owners[maybe[hit]].astype(np.int64) << 32 | at[hit])
    return both >> 32, both & 0xFFFFFFFF


def _sieve(table: np.ndarray) -> np.ndarray:
    sieve = np.zeros(1 << 20, bool)
    sieve[(table & np.uint64(len(sieve) - 1)).astype(np.int64)] = True
    return sieve


def _drawn(batches, draws: np.ndarray):
    """The texts whose draw is in the sorted sample, with their places in it."""
    for batch in batches:
        own = batch.column("draw").to_numpy()
        at = np.minimum(np.searchsorted(draws, own), max(len(draws) - 1, 0))
        hit = draws[at] == own if len(draws) else np.zeros(len(own), bool)
        yield from small_batches([batch.append_column("place", pa.array(at)).filter(pa.array(hit))], "text")


def _toxic_features(draws: np.ndarray):
    return lambda batches: (_count_features(batch) for batch in _drawn(batches, draws))


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, owners = _features(batch.column("text"))
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, texts = np.unique(keys[new], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts)], ["key", "texts"])


def _examples(table: np.ndarray, draws: np.ndarray):
    sieve = _sieve(table)

    def run(batches):
        for batch in _drawn(batches, draws):
            owners, at = _known(*_features(batch.column("text")), table, sieve)
            edges, at = np.searchsorted(owners, np.arange(batch.num_rows + 1)), at.astype(np.int32)
            packed = pa.array([at[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("place"), packed], ["place", "features"])
    return run


def train(examples: list[np.ndarray], labels: np.ndarray, features: int, rate: float = 1.0, smooth: float = 1.0,
          l1: float = 0.3, l2: float = 0.1, passes: int = 10) -> tuple[np.ndarray, float]:
    """FTRL-proximal over texts given as arrays of feature numbers; returns the weights and the intercept.

    A feature counts by the log ratio of its shares of toxic and clean texts. Otherwise the many common words of a
    text, which tell nothing, learn as fast as the few that do, and outweigh them.
    """
    held = np.ones((2, features))
    for own, label in zip(examples, labels):
        held[int(label > 0), own] += 1
    toxic = np.count_nonzero(labels > 0)
    tells = np.log(held[1] / (toxic + 2)) - np.log(held[0] / (len(labels) - toxic + 2))
    value = np.append(tells, 1.0)
    z, n = np.zeros(features + 1), np.zeros(features + 1)

    def weights(at):
        pull = np.where(at == features, 0.0, l1)  # the intercept isn't drawn to zero
        return np.where(np.abs(z[at]) > pull, -(z[at] - np.sign(z[at]) * pull) / ((smooth + np.sqrt(n[at])) / rate + l2), 0.0)

    for _ in range(passes):
        for own, label in zip(examples, labels):
            at = np.append(np.asarray(own, np.int64), features)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value[at], -35, 35))) - label) * value[at]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
            n[at] += slope**2
    final = weights(np.arange(features + 1)) * value
    return final[:-1], float(final[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", most_texts: int = 30_000,
                 least_texts: int = 4) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), of which at most ``most_texts`` are used, drawn by a hash of the id.

    Features come from toxic texts, where ``least_texts`` of them must hold one. Rows with a null id or label teach
    nothing. Without any toxic example every text scores the same.
    """
    draw = lambda id: F.xxhash64(F.col(id).cast("string")).alias("draw")
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy(draw("doc_id")).agg(F.max(F.col("toxic").cast("double")).alias("toxic"))
              .orderBy("draw").limit(most_texts).toPandas())
    draws, toxic = sample["draw"].to_numpy(np.int64), sample["toxic"].to_numpy(float)
    texts = docs.where(F.col(id).isNotNull()).select(draw(id), F.col(text).alias("text"))
    found = (texts.mapInArrow(_toxic_features(draws[toxic > 0]), "key long, texts long")
             .groupBy("key").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least_texts).select("key").toPandas())
    table = np.sort(found["key"].to_numpy(np.int64).view(np.uint64))
    rows = written(texts.mapInArrow(_examples(table, draws), "place long, features binary"), "toxicity-examples")
    # One partition at a time, so that the driver holds the packed sample once.
    examples = sorted(((r["place"], np.frombuffer(r["features"], np.int32)) for r in rows.toLocalIterator()), key=lambda x: x[0])
    weights, bias = train([own for _, own in examples], toxic[[place for place, _ in examples]] if examples else toxic[:0], len(table))
    kept = weights != 0
    return ToxicityModel(table[kept], weights[kept], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score): the chance that each whole text is toxic. A null text scores like an empty one."""
    sieve = _sieve(model.keys)

    def run(batches):
        for batch in small_batches(batches, "text"):
            owners, at = _known(*_features(batch.column("text")), model.keys, sieve)
            total = model.bias + np.bincount(owners, model.weights[at], batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
