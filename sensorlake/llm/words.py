"""Words of many texts at once, straight from Arrow's text buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)

BASE = 0xD1342543DE82EF95
SPAN = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A reversible scramble of 64-bit numbers, so that equal parts of their range hold equal shares."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, A-Z in lower case if asked, and where each text begins; null is empty."""
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return LOWER[raw] if lower else raw, at - at[0]


def spans(data: np.ndarray, at: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; a word also ends where its text does."""
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    same = np.ones(len(data) + 1, bool)
    same[at] = False
    first[1:] &= ~(inside[:-1] & same[1:-1])
    last[:-1] &= ~(inside[1:] & same[1:-1])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span: a polynomial over its bytes, from running sums over short stretches."""
    out = np.empty(len(starts), np.uint64)
    i, power, inverse = 0, np.empty(0, np.uint64), np.empty(0, np.uint64)
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        stretch = data[starts[i] : ends[j - 1]]
        if len(power) < len(stretch):
            n = max(len(stretch), min(SPAN, len(data)))
            power = np.cumprod(np.full(n, BASE, np.uint64))
            inverse = np.cumprod(np.full(n, pow(BASE, -1, 1 << 64), np.uint64))
        total = np.zeros(len(stretch) + 1, np.uint64)
        np.cumsum((stretch.astype(np.uint64) + np.uint64(1)) * power[: len(stretch)], out=total[1:])
        a, b = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def hashed_words(texts: pa.Array, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and how many words each text has."""
    data, at = text_bytes(texts)
    starts, ends = spans(data, at, breaks)
    return hashes(data, starts, ends), np.diff(np.searchsorted(starts, at))


def word_hash(word: str) -> int:
    """The hash that :func:`hashed_words` gives for one word."""
    return int(hashed_words(pa.array([word]), np.zeros(256, bool))[0][0])


def blocks(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> list[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, to bound a task's memory."""
    if not batch.num_rows:
        return []
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
