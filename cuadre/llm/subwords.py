"""SentencePiece BPE segmentation with seeded merge dropout, and its decoding.

Merges run best-first, as in plain BPE, but a keyed hash rules out each candidate merge with a
given chance, so one word gets varied segmentations that all decode to the same text. Merges
never cross from a word into the next space, so each distinct word of a batch is segmented once
for each of a few dropout draws, all words at a time in array steps. Characters that the
vocabulary lacks become byte pieces, and so does the character that stands for a space.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.words import EXACT, hash_spans, mix, small_batches, text_bytes

_SPACE, _NONE = "▁", np.int64(2**62)
#: Longer words (text without spaces) go through the agenda one by one.
_LONG = 64


class Vocabulary:
    """A BPE model's pieces and merges as arrays, small enough to ship with each task."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        plain = {p: i for i, p in enumerate(pieces) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.by_char = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.by_char[ord(piece)] = i
        self.space = self.by_char[32] = plain[_SPACE]
        self.by_char[ord(_SPACE)] = -1
        rank = {p: r for r, p in enumerate(sorted(plain, key=lambda p: (-model.get_score(plain[p]), plain[p])))}
        merges = sorted((plain[p[:k]] << 32 | plain[p[k:]], rank[p], i) for p, i in plain.items()
                        for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))
        slot = self._slot(self.pairs)
        self.slots = np.zeros(1 << 20, np.int32)  # where each pair is, or -1 if several share the slot
        self.slots[slot] = np.where(np.bincount(slot, minlength=1 << 20)[slot] > 1, -1, np.arange(len(slot)))
        raw = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.text, self.ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw])

    @staticmethod
    def _slot(pair: np.ndarray) -> np.ndarray:
        return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).view(np.int64)

    def merge(self, left, right, place, word, chance: float):
        """(rank, merged piece) of pairs of symbols; no rank where there is no such piece or the hash rules it out."""
        pair = left.astype(np.int64) << 32 | right
        at = self.slots[self._slot(pair)]
        shared = np.flatnonzero(at < 0)
        at[shared] = np.minimum(np.searchsorted(self.pairs, pair[shared]), len(self.pairs) - 1)
        merged = self.merged[at]
        draw = mix(word + (place.astype(np.uint64) << np.uint64(32) | merged.astype(np.uint64))) >> np.uint64(11)
        usable = (self.pairs[at] == pair) & (left >= 0) & (right >= 0) & (draw >= chance * 2**53)
        return np.where(usable, self.ranks[at], _NONE), merged


def _flat(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places of stretches that begin at ``starts``, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _agenda(v: Vocabulary, symbols: np.ndarray, word: np.uint64, chance: float) -> np.ndarray:
    """The pieces of one long word, by an agenda of candidate merges."""
    n = len(symbols)
    symbols, after, before = symbols.copy(), np.arange(1, n + 1), np.arange(-1, n - 1)

    def candidates(left):
        right = after[left]
        rank, merged = v.merge(symbols[left], symbols[right], left, word, chance)
        return [(r, i, j, m, a, b) for r, i, j, m, a, b in zip(*(x.tolist() for x in (rank, left, right, merged, symbols[left], symbols[right]))) if r < _NONE]

    heap = candidates(np.arange(n - 1))
    heapq.heapify(heap)
    while heap:
        _, i, j, merged, a, b = heapq.heappop(heap)
        if symbols[i] != a or symbols[j] != b or after[i] != j:
            continue
        symbols[i], symbols[j], after[i] = merged, -2**31, after[j]
        if after[j] < n:
            before[after[j]] = i
        for entry in candidates(np.array([k for k in (before[i], i) if k >= 0 and after[k] < n], np.int64)):
            heapq.heappush(heap, entry)
    return symbols[symbols != -2**31]


def segment(v: Vocabulary, symbols: np.ndarray, sizes: np.ndarray, words: np.ndarray, chance: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols; returns all words' pieces in a row and how many each has."""
    out, counts, firsts = symbols.copy(), sizes.copy(), np.cumsum(sizes) - sizes
    for w in np.flatnonzero(sizes > _LONG):
        pieces = _agenda(v, symbols[firsts[w] : firsts[w] + sizes[w]], words[w], chance)
        out[firsts[w] : firsts[w] + len(pieces)], counts[w] = pieces, len(pieces)
    active = np.flatnonzero((sizes > 1) & (sizes <= _LONG))
    size, owner = sizes[active], np.repeat(active, sizes[active])
    now, place = symbols[_flat(size, firsts[active])], _flat(size, np.zeros(len(size), np.int64))
    rank, merged = np.full(len(now), _NONE), np.zeros(len(now), np.int64)
    todo = np.flatnonzero(owner[1:] == owner[:-1])
    while len(active):
        rank[todo], merged[todo] = v.merge(now[todo], now[todo + 1], place[todo], words[owner[todo]], chance)
        starts = np.cumsum(size) - size
        best = np.minimum.reduceat(np.where(rank < _NONE, rank << 32 | np.arange(len(now)), _NONE), starts)
        going = best < _NONE
        if not going.all():
            done = ~going
            out[_flat(size[done], firsts[active[done]])] = now[_flat(size[done], starts[done])]
            counts[active[done]] = size[done]
            kept = np.repeat(going, size)
            shift = np.cumsum(~kept)
            now, place, rank, merged, owner = (x[kept] for x in (now, place, rank, merged, owner))
            active, size, best = active[going], size[going], best[going]
            at = (best & 0xFFFFFFFF) - shift[best & 0xFFFFFFFF]
        else:
            at = best & 0xFFFFFFFF
        if not len(active):
            break
        now[at] = merged[at]
        rank[at] = rank[at + 1]
        kept = np.ones(len(now), bool)
        kept[at + 1] = False
        now, place, rank, merged, owner = (x[kept] for x in (now, place, rank, merged, owner))
        size, at = size - 1, at - np.arange(len(at))
        left, right = at - 1, at[at + 1 < len(now)]
        left = left[left >= 0]
        rank[at] = _NONE
        todo = np.concatenate([left[owner[left] == owner[left + 1]], right[owner[right] == owner[right + 1]]])
    return out[_flat(counts, firsts)], counts


def encode(v: Vocabulary, texts: pa.Array, ids: np.ndarray, chance: float, seed: int, draws: int) -> pa.ListArray:
    """The pieces of each text; ``ids`` are 64-bit keys of the texts, which choose each word's draw."""
    data, bounds = text_bytes(texts)
    n = len(bounds) - 1
    if not len(data):
        return pa.array([[]] * n, pa.list_(pa.int32()))
    gap = data == 32
    begins = gap.copy()
    begins[1:] &= ~gap[:-1]
    opening = bounds[:-1][np.diff(bounds) > 0]
    begins[opening] = True
    begins = np.flatnonzero(begins)
    ends, first = np.append(begins[1:], len(data)), np.searchsorted(begins, bounds)
    opens = np.zeros(len(begins), bool)
    opens[np.searchsorted(begins, opening)] = True
    keys = hash_spans(data, begins, ends, EXACT) + opens
    if chance:
        turn = np.arange(len(begins)) - np.repeat(first[:-1], np.diff(first))
        draw = mix(np.repeat(ids, np.diff(first)) + mix(turn.astype(np.uint64) + np.uint64(seed))) % np.uint64(draws)
        keys = mix(keys + mix(draw + np.uint64(seed)))
    words, sample, place = np.unique(keys, return_index=True, return_inverse=True)

    sizes = (ends - begins)[sample]
    raw = data[_flat(sizes, begins[sample])]
    chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    char_ends = leads[edges]
    symbols = v.by_char[chars]
    symbols[symbols < 0] = -1 - chars[symbols < 0].astype(np.int32)
    extra = opens[sample]
    symbols = np.insert(symbols, char_ends[:-1][extra], v.space)
    pieces, counts = segment(v, symbols, np.diff(char_ends) + extra, words, chance)

    if (missing := pieces < 0).any():
        code = np.where(missing, -1 - pieces, 0)
        width = 1 + missing * ((code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF))
        wide = np.repeat(pieces, width)
        wide[np.repeat(missing, width)] = v.bytes[np.frombuffer(code[missing].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        owner = np.repeat(np.arange(len(counts)), counts)
        pieces, counts = wide, np.bincount(owner, width, len(counts)).astype(np.int64)
    starts, each = np.cumsum(counts) - counts, counts[place]
    totals = np.concatenate([[0], np.cumsum(each)])
    return pa.ListArray.from_arrays(pa.array(totals[first].astype(np.int32)), pa.array(pieces[_flat(each, starts[place])].astype(np.int32)))


def decode(v: Vocabulary, pieces: pa.ListArray) -> pa.Array:
    """The texts of lists of pieces, without the space that encoding puts in front."""
    bounds, flat = pieces.offsets.to_numpy(), pieces.values.to_numpy()
    flat, bounds = flat[bounds[0] : bounds[-1]], bounds - bounds[0]
    sizes = np.diff(v.ends, prepend=0)[flat]
    text = v.text[_flat(sizes, v.ends[flat] - sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
    return pa.array([text[a + 1 : b].decode() if b > a else "" for a, b in zip(ends[:-1], ends[1:])], pa.string())


def _vocabulary(model_file: str | None) -> Vocabulary:
    return Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", model_file: str | None = None,
                     chance: float = 0.1, seed: int = 0, draws: int = 64) -> DataFrame:
    """(doc_id, text, pieces): the piece numbers of each text.

    ``chance`` is that of skipping a merge; 0 gives plain BPE. ``draws`` is the number of
    segmentations a word can have under one seed. The same id, text and seed give the same pieces, but
    rows that repeat the id of the row before them, as copies in a mix do, get pieces of their own.
    A null or empty text has no pieces.
    """
    v = _vocabulary(model_file)
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(id).cast("string")).alias("key"))

    def run(batches):
        last, copies = None, 0
        for batch in small_batches(batches, "text", 1 << 20):
            keys = batch.column("key").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            copy = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(keys))))
            copy[: firsts[1] if len(firsts) > 1 else None] += copies if keys[0] == last else 0
            last, copies = keys[-1], int(copy[-1]) + 1
            pieces = encode(v, batch.column("text"), np.where(copy > 0, mix(keys + copy.astype(np.uint64)), keys), chance, seed, draws)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pieces], ["doc_id", "text", "pieces"])
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, pieces array<int>")


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The encoded documents with ``decoded``, the text that their pieces spell."""
    v = _vocabulary(model_file)

    def run(batches):
        for batch in small_batches(batches, "text", 1 << 20):
            yield batch.append_column("decoded", decode(v, batch.column("pieces")))
    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string, pieces array<int>, decoded string")
