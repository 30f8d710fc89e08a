"""Aligning the tokens that two tokenizers cut the same text into.

Both sequences spell the same bytes, so tokens meet where they end at the same byte. The ends of
a batch's tokens are running sums of their lengths; one full join of both tokenizers' ends gives
every stretch between ends with the token of each side that covers it. Each such stretch is a
link between two tokens, and stretches at which both sides end close a group. All of it is done
on whole Arrow tables. How many documents link two ids is counted in each batch, summed by Spark
and kept in sorted arrays that tasks map into memory.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm import byte_bpe
from cuadre.llm.shared import new_folder, read_arrays, write_arrays, written
from cuadre.llm.words import small_batches

#: Pairs of ids in one array file, about.
SHARD = 1 << 20
#: Pairs that a task counts before it passes them on.
HELD = 1 << 20
#: Tokens that are aligned at a time, unless one text has more.
STEP = 1 << 18


@lru_cache(maxsize=2)
def _pieces(file: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """(encoder, bytes of each piece) of a model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return model, [piece(i) for i in range(model.vocab_size())]


def _same(text: str | None, ids: list[int], pieces: list[bytes]) -> bool:
    return b"".join([pieces[i] for i in ids]) == b" " + text.encode()


def _encode(bytes_file: str, pieces_file: str):
    """Both sequences of each text behind a space; none where the pieces don't spell the text."""
    def run(batches):
        model, pieces = _pieces(pieces_file)
        for batch in small_batches(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            b = model.encode([text or "" for text in texts], num_threads=1)
            b = [own if text and _same(text, own, pieces) else [] for text, own in zip(texts, b)]
            a = [byte_bpe.encode(bytes_file, " " + text).astype(np.int32) if own else np.zeros(0, np.int32) for text, own in zip(texts, b)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32()))], ["doc_id", "a", "b"])
    return run


def link_tokens(a: pa.ListArray, b: pa.ListArray, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Table:
    """(text, a, b, ends_a, ends_b): each link of two ids in the order of the texts' bytes, and which of the two end there.

    ``a_sizes`` and ``b_sizes`` are the numbers of bytes of the ids. As both sequences of a text have equal length,
    running sums over all texts end at the same numbers.
    """
    flat_a, flat_b = a.flatten(), b.flatten()
    left = pa.table({"end": pc.cumulative_sum(a_sizes.take(flat_a)), "a": flat_a, "text": pc.list_parent_indices(a)})
    right = pa.table({"end": pc.cumulative_sum(b_sizes.take(flat_b)), "b": flat_b})
    both = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    # a token covers every stretch up to its end, so a stretch's token is the next one that ends
    filled = {name: pc.fill_null_backward(both[name]) for name in ("text", "a", "b")}
    return pa.table(filled | {"ends_a": pc.is_valid(both["a"]), "ends_b": pc.is_valid(both["b"])})


def _pairs(links: pa.Table) -> pa.Array:
    return pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))


def _sizes(pieces: list[bytes]) -> pa.Array:
    return pa.array([len(piece) for piece in pieces], pa.int64())


def _count_pairs(bytes_file: str, pieces_file: str):
    def run(batches):
        a_sizes, b_sizes = _sizes(byte_bpe.load(bytes_file)[1]), _sizes(_pieces(pieces_file)[1])

        def counted(batch):
            links = link_tokens(batch.column("a"), batch.column("b"), a_sizes, b_sizes)
            once = pa.table({"text": links["text"], "pair": _pairs(links)}).group_by(["text", "pair"], use_threads=False).aggregate([])
            return once.group_by("pair", use_threads=False).aggregate([("text", "count")]).select(["pair", "text_count"]).rename_columns(["pair", "documents"])

        held = pa.table({"pair": pa.array([], pa.int64()), "documents": pa.array([], pa.int64())})
        summed = lambda table: table.group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])
        for counts in map(counted, small_batches(batches, "a", STEP)):
            held = summed(pa.concat_tables([held, counts]))
            if held.num_rows > HELD:
                yield from held.combine_chunks().to_batches()
                held = held.slice(0, 0)
        yield from held.combine_chunks().to_batches()
    return run


def _write_pairs(folder: str, shards: int):
    """Write a shard's pairs in order, each with its count and whether no other pair of its first id has more."""
    def run(batches):
        parts = [pa.table(batch) for batch in batches if batch.num_rows]
        if parts:
            table = pa.concat_tables(parts).sort_by("pair")
            pairs, documents = table["pair"].to_numpy(), table["documents"].to_numpy()
            starts = np.flatnonzero(np.append(True, np.diff(pairs >> 32) != 0))
            most = np.repeat(np.maximum.reduceat(documents, starts), np.diff(np.append(starts, len(pairs))))
            shard = int(pairs[0] >> 32) % shards
            write_arrays(f"{folder}/{shard}", {"pairs": pairs, "documents": documents, "best": (documents == most).astype(np.uint8)})
            yield pa.RecordBatch.from_arrays([pa.array([shard])], ["shard"])
    return run


def _look_up(folder: str, shards: int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(count, best) of pairs that were all counted."""
    documents, best, shard = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64), (pairs >> 32) % shards
    for s in np.unique(shard):
        own, table = np.flatnonzero(shard == s), read_arrays(f"{folder}/{s}")
        at = np.searchsorted(table["pairs"], pairs[own])
        documents[own], best[own] = table["documents"][at], table["best"][at]
    return documents, best


def _joined(ids: pa.ListArray, ends: np.ndarray) -> pa.Array:
    """The ids of each group in decimal with commas between; ``ends`` counts the ids up to each group's last."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), ids.flatten().cast(pa.string())), ",")


def _report(bytes_file: str, pieces_file: str, folder: str, shards: int):
    def run(batches):
        a_sizes, b_sizes = _sizes(byte_bpe.load(bytes_file)[1]), _sizes(_pieces(pieces_file)[1])

        def aligned(batch):
            a, b = batch.column("a"), batch.column("b")
            links = link_tokens(a, b, a_sizes, b_sizes)
            ends_a, ends_b = (links[name].to_numpy() for name in ("ends_a", "ends_b"))
            closes = ends_a & ends_b
            pairs = _pairs(links).combine_chunks().dictionary_encode()
            documents, best = (pa.array(values).take(pairs.indices) for values in _look_up(folder, shards, pairs.dictionary.to_numpy()))
            sums = (pa.table({"text": links["text"], "links": np.ones(len(closes), np.int64), "groups": closes.astype(np.int64), "best": best, "sum": documents})
                    .group_by("text", use_threads=False).aggregate([(name, "sum") for name in ("links", "groups", "best", "sum")]))
            totals = np.zeros((4, batch.num_rows), np.int64)
            for total, name in zip(totals, ("links", "groups", "best", "sum")):
                total[sums["text"].to_numpy()] = sums[f"{name}_sum"].to_numpy()
            groups = pc.binary_join_element_wise(_joined(a, np.cumsum(ends_a)[closes]), _joined(b, np.cumsum(ends_b)[closes]), "|")
            groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(totals[1])).astype(np.int32)), groups), ";")
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.list_value_length(a).cast(pa.int64()), pc.list_value_length(b).cast(pa.int64()),
                 *(pa.array(totals[i]) for i in (1, 0, 2, 3)), groups],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
        return map(aligned, small_batches(batches, "a", STEP))
    return run


def encode_twice(docs: DataFrame, id: str = "doc_id", text: str = "text", bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """(doc_id, a, b): each text's ids by a byte-level vocabulary and by one of pieces, both behind a leading space.

    Special tokens that a text spells out are plain text. A text that is null or empty, or that its pieces
    don't spell byte for byte, has no ids.
    """
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    files = byte_bpe.tokenizer_file("byte_bpe_50k.json", bytes_file), byte_bpe.tokenizer_file("piece_bpe_32k.model", pieces_file)
    return docs.mapInArrow(_encode(*files), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a array<int>, b array<int>")


def pair_counts(encoded: DataFrame, bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """(pair, documents): how many documents link each two ids; ``pair`` holds the first in its upper 32 bits. Repeated rows count each."""
    files = byte_bpe.tokenizer_file("byte_bpe_50k.json", bytes_file), byte_bpe.tokenizer_file("piece_bpe_32k.model", pieces_file)
    return (encoded.select("a", "b").mapInArrow(_count_pairs(*files), "pair long, documents long")
            .groupBy("pair").agg(F.sum("documents").alias("documents")))


def align_tokens(docs: DataFrame, id: str = "doc_id", text: str = "text", bytes_file: str | None = None, pieces_file: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each row.

    ``groups`` lists the shortest stretches that both tokenizers cut alike, as ``a1,a2|b1;a3|b2``. A link is a pair of
    tokens with a byte in common; its count is the number of documents that link its two ids. ``n_best`` links have the
    greatest count of all with their first id, ties included. Texts without ids (see encode_twice) have zeros and no groups.
    """
    files = byte_bpe.tokenizer_file("byte_bpe_50k.json", bytes_file), byte_bpe.tokenizer_file("piece_bpe_32k.model", pieces_file)
    encoded = written(encode_twice(docs, id, text, *files), "encoded-twice")
    pairs = written(pair_counts(encoded, *files), "pair-counts")
    folder, shards = new_folder(docs.sparkSession, "pair-arrays"), -(-pairs.count() // SHARD) or 1
    shard = F.shiftright("pair", 32) % shards
    pairs.repartitionById(shards, shard.cast("int")).mapInArrow(_write_pairs(folder, shards), "shard long").collect()
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(_report(*files, folder, shards), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
