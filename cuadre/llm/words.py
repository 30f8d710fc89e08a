"""Words of whole Arrow batches as 64-bit hashes, without a Python loop over words.

A word is a run of characters other than space and the control characters 9 to 13; A-Z count
as a-z. A word's hash is a polynomial in random values of its UTF-8 bytes, taken from running
sums over the batch's byte buffer, so that the cost is a few array passes per byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute

_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
#: The same for words of letters and digits alone; all bytes of other alphabets count as letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: The bytes' values where capitals count.
EXACT = _VALUE.copy()
_VALUE[65:91] = _VALUE[97:123]
_BASE, _UNBASE = 0x9E3779B97F4A7C17, pow(0x9E3779B97F4A7C17, -1, 2**64)
#: Bytes hashed at a time, so that the temporary arrays stay in the processor's cache.
_SPAN = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    np.multiply.accumulate(np.full(n - 1, base, np.uint64), out=out[1:])
    return out


_UP, _DOWN = _powers(_BASE, 2 * _SPAN), _powers(_UNBASE, 2 * _SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values: equal inputs stay equal, others look random."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text begins (one more entry
    closes the last). A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends in the bytes, and the number of each text's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~gap[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, bounds)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """The hash of each stretch of bytes; the stretches are in order and don't overlap.

    ``values`` are the bytes' values; by default A-Z have those of a-z.
    """
    values = _VALUE if values is None else values
    out, i = np.empty(len(begins), np.uint64), 0
    while i < len(begins):
        first = begins[i]
        j = max(i + 1, int(np.searchsorted(begins, first + _SPAN)))
        n = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_UNBASE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first : first + n]] * up[:n], out=sums[1:])
        a, b = begins[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hashed_words(texts: pa.Array | pa.ChunkedArray, gap: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words of all texts in order, the number of each text's first word)."""
    data, bounds = text_bytes(texts)
    begins, ends, first = word_spans(data, bounds, gap)
    return hash_spans(data, begins, ends), first


def small_batches(batches, text: str, most: int = 1 << 21):
    """The same rows in batches of about ``most`` bytes of text, or values of lists, to bound a task's memory. A longer text stays whole."""
    for batch in batches:
        size = pa.compute.list_value_length if pa.types.is_list(batch.column(text).type) else pa.compute.binary_length
        sizes = pa.compute.fill_null(size(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part, start = np.cumsum(sizes) // most, 0
        for end in [*(np.flatnonzero(part[1:] != part[:-1]) + 1), len(sizes)] if len(sizes) else []:
            yield batch.slice(start, end - start)
            start = end
        batch = None  # frees it before the next one is read
