"""Lines that many documents share, counted in the corpus and dropped from every text.

A line's key is the line without surrounding white space, A-Z as a-z. Its count of documents
lies in an array at the place that a minimal perfect hash gives the key, so texts look their
lines up in mapped arrays and never join with a table of lines. The hash and the arrays are
split into shards by the key's hash, each built by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import new_folder, read_arrays, shard_count, write_arrays
from cuadre.llm.words import hash_spans, mix, small_batches, text_bytes, word_spans

_ONE, _WORD_BITS = np.uint64(1), np.uint64(63)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)


def perfect_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash over distinct keys: levels of bits, each set where one key alone falls.

    Keys that collide go on to the next level. A key's number is the count of set bits before its own.
    """
    sizes, levels, level = [], [], 0
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        at = _places(keys, level, size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys, level = keys[~alone[at]], level + 1
    bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    return {"sizes": np.array(sizes, np.int64), "bits": bits, "before": before}


def numbers(table: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number from 0 on; -1 or any number for a key that was not there when the hash was built."""
    out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(table["sizes"]):
        if not len(left):
            break
        at = _places(keys[left], level, size) + np.uint64(start)
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & _WORD_BITS
        bits = table["bits"][word]
        found = (bits >> bit) & _ONE == _ONE
        below = np.bitwise_count(bits & ((_ONE << bit) - _ONE))
        out[left[found]] = (table["before"][word] + below)[found]
        left, start = left[~found], start + int(size)
    return out


def _lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of all lines of all texts: bytes, begins, ends, keys (0 for a line without a word), first line of each text."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    n = len(bounds) - 1
    first = np.searchsorted(breaks, bounds) + np.arange(n + 1)
    begins, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    opens, closes = np.ones(first[-1], bool), np.ones(first[-1], bool)
    opens[first[:-1]], closes[first[1:] - 1] = False, False
    begins[first[:-1]], begins[opens] = bounds[:-1], breaks + 1
    ends[first[1:] - 1], ends[closes] = bounds[1:], breaks
    word_begins, word_ends, _ = word_spans(data, bounds)
    a, b = np.searchsorted(word_begins, begins), np.searchsorted(word_begins, ends)
    full, keys = a < b, np.zeros(first[-1], np.uint64)
    keys[full] = hash_spans(data, word_begins[a[full]], word_ends[b[full] - 1])
    return data, begins, ends, keys, first


def _count_lines(text: str):
    def run(batches):
        for batch in small_batches(batches, text):
            *_, keys, first = _lines(batch.column(text))
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            keys, documents = np.unique(keys[new & (keys != 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(documents)], ["key", "documents"])
    return run


def _build(folder: str, shards: int):
    def run(batches):
        parts = [(b.column("key").to_numpy().view(np.uint64), b.column("documents").to_numpy()) for b in batches if b.num_rows]
        if parts:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            documents = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
            table, shard = perfect_hash(keys), int(keys[0] % np.uint64(shards))
            at = numbers(table, keys)
            table |= {"prints": np.empty(len(keys), np.uint32), "documents": np.empty(len(keys), np.uint32)}
            table["prints"][at], table["documents"][at] = keys >> np.uint64(32), np.minimum(documents, 2**32 - 1)
            write_arrays(f"{folder}/{shard}", table)
            yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([len(keys)])], ["shard", "lines"])
    return run


def index_lines(docs: DataFrame, text: str = "text", shards: int | None = None) -> tuple[str, int, frozenset[int]]:
    """Count every line's documents and write the arrays; returns the folder, the number of shards and those with lines."""
    spark = docs.sparkSession
    shards, folder = shards or shard_count(spark), new_folder(spark, "line-counts")
    counts = docs.select(text).mapInArrow(_count_lines(text), "key long, documents long")
    shard = F.pmod(F.pmod("key", F.lit(shards)) + F.when(F.col("key") < 0, F.lit(2**64 % shards)).otherwise(F.lit(0)), F.lit(shards))
    built = counts.repartitionById(shards, shard.cast("int")).mapInArrow(_build(folder, shards), "shard long, lines long")
    return folder, shards, frozenset(row["shard"] for row in built.collect())


def _drop_lines(text: str, index: tuple[str, int, frozenset[int]], min_documents: int):
    folder, shards, filled = index

    def run(batches):
        for batch in small_batches(batches, text):
            data, begins, ends, keys, first = _lines(batch.column(text))
            common, shard = np.zeros(len(keys), bool), (keys % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            edges = np.searchsorted(shard[order], np.arange(shards + 1))
            for s in np.flatnonzero(np.diff(edges)):
                own = order[edges[s] : edges[s + 1]]
                own = own[keys[own] != 0]
                if len(own) and int(s) in filled:
                    table = read_arrays(f"{folder}/{s}")
                    at = numbers(table, keys[own])
                    known = (at >= 0) & (table["prints"][at] == keys[own] >> np.uint64(32))
                    common[own] = known & (table["documents"][at] >= min_documents)
            dropped = np.add.reduceat(common, first[:-1], dtype=np.int64) if len(first) > 1 else np.zeros(0, np.int64)
            texts, raw = batch.column(text).to_pylist(), memoryview(data)
            for i in np.flatnonzero(dropped):
                kept = np.flatnonzero(~common[first[i] : first[i + 1]]) + first[i]
                texts[i] = b"\n".join(raw[begins[k] : ends[k]] for k in kept).decode()
            yield pa.RecordBatch.from_arrays(
                [*(c for name, c in zip(batch.schema.names, batch.columns) if name != text),
                 pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(dropped)],
                [*(name for name in batch.schema.names if name != text), "text", "n_lines", "n_dropped"])
    return run


def line_report(docs: DataFrame, id: str = "doc_id", text: str = "text", min_documents: int = 10) -> DataFrame:
    """Each document's text without the lines that at least ``min_documents`` documents hold, and its line counts.

    Lines of white space alone stay. A null or empty text is one empty line; null stays null.
    Repeated rows count as documents of their own, and all copies lose their common lines.
    """
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_drop_lines("text", index_lines(docs), min_documents),
                           f"doc_id {kind}, text string, n_lines long, n_dropped long")


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10) -> DataFrame:
    """The documents with the columns they came with, without the lines that many documents share."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    own = names[docs.columns.index(text)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema if f.name != own)
    out = plain.mapInArrow(_drop_lines(own, index_lines(plain, own), min_documents),
                           f"{schema}{', ' if schema else ''}text string, n_lines long, n_dropped long")
    return out.select(*(F.col("text" if name == own else name).alias(was) for name, was in zip(names, docs.columns)))
