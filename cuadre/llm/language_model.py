"""An interpolated modified Kneser-Ney model of word pairs, for scoring whole texts.

Tasks count the words and pairs of their texts; a shuffle by hash brings equal ones together, and
each shard is written as a sorted hash array with its counts. Scoring maps the arrays into memory
and looks words up there, so neither the model nor the texts pass through the driver or a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import new_folder, read_arrays, shard_count, write_arrays
from cuadre.llm.words import hashed_words, mix, small_batches

#: The word that ends each text, and the one that stands before its first word.
_END, _START = np.uint64(0x51ED270B9F3A7C25), np.uint64(0x2545F4914F6CDD1D)
#: Word hashes are cut to 40 bits in pairs, which take most of the space.
_CUT = np.uint64(24)
#: Pairs that a task gathers before it passes them on.
_HELD = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays lie, and the few numbers that hold for the whole corpus."""

    folder: str
    shards: int
    tokens: int
    words: int
    pairs: int
    discounts: tuple[np.ndarray, np.ndarray]  # of pair counts, and of the numbers of words that a word follows
    rest: float  # the share of the single words' distribution that is spread evenly


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by the end word, and each text's first place."""
    words, first = hashed_words(texts)
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _before(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.roll(tokens, 1)
    out[first[:-1]] = _START
    return out


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(mix(left) + right)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, *(np.bincount(place, v, len(keys)).astype(np.int64) for v in values)


def _by_shard(kind: int, shard: np.ndarray, shards: int, *columns: np.ndarray):
    """Rows that each carry one shard's values as bytes."""
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [c[order] for c in columns]
    full = np.flatnonzero(np.diff(edges))
    data = [pa.array([c[edges[s] : edges[s + 1]].tobytes() for s in full], pa.binary()) for c in columns]
    data += [pa.array([None] * len(full), pa.binary())] * (5 - len(columns))
    if len(full):
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array([kind] * len(full), pa.int32()), *data], _ROW)


_ROW = ["shard", "kind", "a", "b", "c", "d", "e"]
_SCHEMA = "shard int, kind int, a binary, b binary, c binary, d binary, e binary"
_WORDS, _PAIRS, _FOLLOWERS, _CONTEXTS = range(4)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys % np.uint64(shards)).astype(np.int64)


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.uint32)


def _count(shards: int):
    def flush(held):
        tokens, before = (np.concatenate(x) for x in zip(*held))
        words, counts = np.unique(tokens, return_counts=True)
        yield from _by_shard(_WORDS, _shard(words >> _CUT, shards), shards, words, _small(counts))
        left, right = before >> _CUT, tokens >> _CUT
        keys, at, counts = np.unique(_pair(left, right), return_index=True, return_counts=True)
        left, right = left[at], right[at]
        high = left << np.uint64(24) | right >> np.uint64(16)  # both words in 80 bits
        yield from _by_shard(_PAIRS, _shard(keys, shards), shards, high, (right & np.uint64(0xFFFF)).astype(np.uint16), _small(counts))

    def run(batches):
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            tokens, first = _tokens(batch.column("text"))
            held.append((tokens, _before(tokens, first)))
            size += len(tokens)
            if size >= _HELD:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)
    return run


def _gather(batches) -> dict[int, list[list[bytes]]]:
    found: dict[int, list[list[bytes]]] = {}
    for batch in batches:
        for _, kind, *columns in zip(*(batch.column(name).to_pylist() for name in _ROW)):
            found.setdefault(kind, []).append(columns)
    return found


def _joined(rows: list[list[bytes]], *kinds) -> list[np.ndarray]:
    return [np.concatenate([np.frombuffer(row[i], kind) for row in rows]) for i, kind in enumerate(kinds)]


def _merge_counts(folder: str, shards: int):
    """Write a shard's word and pair counts; pass on what each pair tells about its two words."""
    def run(batches):
        found = _gather(batches)
        if _WORDS in found:
            words, counts = _summed(*_joined(found.pop(_WORDS), np.uint64, np.uint32))
            write_arrays(f"{folder}/words/{_shard(words[:1] >> _CUT, shards)[0]}", {"keys": words, "count": counts})
            yield from _totals(0, len(words), counts.sum(), np.zeros(4, np.int64))
        if _PAIRS in found:
            high, low, counts = _joined(found.pop(_PAIRS), np.uint64, np.uint16, np.uint32)
            left = high >> np.uint64(24)
            right = (high & np.uint64(0xFFFFFF)) << np.uint64(16) | low
            keys, at, place = np.unique(_pair(left, right), return_index=True, return_inverse=True)
            counts = np.bincount(place, counts, len(keys)).astype(np.int64)
            left, right = left[at], right[at]
            write_arrays(f"{folder}/pairs/{_shard(keys[:1], shards)[0]}", {"keys": keys, "count": _small(counts)})
            yield from _totals(1, len(keys), counts.sum(), np.bincount(np.minimum(counts, 5), minlength=6)[1:5])
            followers, different = np.unique(right, return_counts=True)
            yield from _by_shard(_FOLLOWERS, _shard(followers, shards), shards, followers, _small(different))
            contexts, total, one, two, more = _summed(left, counts, counts == 1, counts == 2, counts > 2)
            yield from _by_shard(_CONTEXTS, _shard(contexts, shards), shards, contexts, *map(_small, (total, one, two, more)))
    return run


def _totals(level: int, *numbers):
    values = np.concatenate([np.atleast_1d(n) for n in numbers]).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([level], pa.int32()), pa.array([values.tobytes()], pa.binary()),
                                      *[pa.array([None], pa.binary())] * 4], _ROW)


def _merge_stats(folder: str, shards: int):
    """Write what a shard's words are as followers and as contexts, in one array of all of them."""
    def run(batches):
        found = _gather(batches)
        if found:
            followers, different = _summed(*_joined(found.get(_FOLLOWERS, []), np.uint64, np.uint32)) if _FOLLOWERS in found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            contexts = _summed(*_joined(found[_CONTEXTS], np.uint64, *[np.uint32] * 4)) if _CONTEXTS in found else [np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 4
            keys = np.union1d(followers, contexts[0])
            table = {"keys": keys}
            for name, own, values in [("follows", followers, different), *zip(("total", "one", "two", "more"), [contexts[0]] * 4, contexts[1:])]:
                table[name] = np.zeros(len(keys), np.int64)
                table[name][np.searchsorted(keys, own)] = values
            write_arrays(f"{folder}/stats/{_shard(keys[:1], shards)[0]}", table)
            yield from _totals(2, len(followers), different.sum(), np.bincount(np.minimum(different, 5), minlength=6)[1:5])
    return run


def _discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many counts are 1 to 4."""
    n = np.maximum(n.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.01 * k, 0.99 * k) for k in (1, 2, 3))])


def fit_language_model(docs: DataFrame, text: str = "text", shards: int | None = None) -> LanguageModel:
    """Count all texts and write the model. A null text counts as an empty one, which has only an end."""
    spark = docs.sparkSession
    shards, folder = shards or shard_count(spark), new_folder(spark, "language-model")
    counts = docs.select(F.col(text).alias("text")).mapInArrow(_count(shards), _SCHEMA)
    merged = counts.repartitionById(shards, F.col("shard")).mapInArrow(_merge_counts(folder, shards), _SCHEMA)
    stats_folder = new_folder(spark, "language-model-stats")
    merged.write.parquet(stats_folder)
    merged = spark.read.schema(merged.schema).parquet(stats_folder)
    stats = merged.where("shard >= 0").repartitionById(shards, F.col("shard")).mapInArrow(_merge_stats(folder, shards), _SCHEMA)
    total = np.zeros((3, 6), np.int64)
    for part in (merged.where("shard < 0"), stats):
        for row in part.select("kind", "a").collect():
            total[row["kind"]] += np.frombuffer(row["a"], np.int64)
    single = _discounts(total[2, 2:])
    ones, twos = total[2, 2:4]
    kept_back = single[1] * ones + single[2] * twos + single[3] * (total[2, 0] - ones - twos)
    return LanguageModel(folder, shards, int(total[0, 1]), int(total[0, 0]), int(total[1, 0]), (_discounts(total[1, 2:]), single),
                         float(kept_back / total[2, 1]) if total[2, 1] else 1.0)


def _look_up(folder: str, shards: int, keys: np.ndarray, shard: np.ndarray, names: tuple[str, ...]) -> list[np.ndarray]:
    """The values of sorted distinct keys, 0 where the arrays lack one."""
    out = [np.zeros(len(keys), np.int64) for _ in names]
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in np.flatnonzero(np.diff(edges)):
        own = order[edges[s] : edges[s + 1]]
        try:
            table = read_arrays(f"{folder}/{s}")
        except FileNotFoundError:  # no training text has a word of this shard
            continue
        at = np.minimum(np.searchsorted(table["keys"], keys[own]), len(table["keys"]) - 1)
        hit = table["keys"][at] == keys[own]
        for values, name in zip(out, names):
            values[own[hit]] = table[name][at[hit]]
    return out


def token_scores(model: LanguageModel, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(count in the training texts, log10 probability after the word before it) of each token."""
    words, place = np.unique(np.concatenate([tokens, before]), return_inverse=True)
    cut = words >> _CUT
    count, = _look_up(f"{model.folder}/words", model.shards, words, _shard(cut, model.shards), ("count",))
    follows, total, one, two, more = _look_up(f"{model.folder}/stats", model.shards, cut, _shard(cut, model.shards), ("follows", "total", "one", "two", "more"))
    pair, single = model.discounts
    alone = (follows - single[np.minimum(follows, 3)]) / max(model.pairs, 1) + model.rest / (model.words + 1)
    spare = (pair[1] * one + pair[2] * two + pair[3] * more) / np.maximum(total, 1)
    spare[total == 0] = 1
    now, then = place[: len(tokens)], place[len(tokens) :]
    pairs, at = np.unique(_pair(before >> _CUT, tokens >> _CUT), return_inverse=True)
    seen, = _look_up(f"{model.folder}/pairs", model.shards, pairs, _shard(pairs, model.shards), ("count",))
    chance = ((seen - pair[np.minimum(seen, 3)])[at] / np.maximum(total, 1)[then]) + spare[then] * alone[now]
    return count[now], np.log10(chance)


def score_texts(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each whole text, its end counted as a token.

    ``score`` is the model's log10 probability of the text, so its perplexity is
    10 ^ (-score / n_tokens); ``base_score`` is that of single words with one added to each count.
    """
    def run(batches):
        for batch in small_batches(batches, "text", 1 << 22):
            tokens, first = _tokens(batch.column("text"))
            count, score = token_scores(model, tokens, _before(tokens, first))
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            add = lambda values, kind: pa.array(np.add.reduceat(values, first[:-1], dtype=kind) if len(first) > 1 else np.zeros(0, kind))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), add(count > 0, np.int64), add(base, float), add(score, float)],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
