"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split into pieces by a pattern.  New pieces are sorted into matrices by
length, one row of byte tokens each, padded; in each round every row merges its
leftmost pair of minimum rank, and rows without such a pair leave the matrix.  Ranks
of pairs come from a hash table.  A null text has no tokens.

Tokens are stored as little-endian unsigned 32-bit integers in a binary column:
``numpy.frombuffer(row.tokens, "<u4")``.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sensorlake.llm.words import blocks

#: Pieces are merged separately: contractions, words, numbers and signs with a leading space, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, as a matrix would take a round for each of their bytes.
LONGEST_ROW = 512
PIECES_KEPT = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return sorted(ranks, key=ranks.__getitem__)


class PairTable:
    """Rank of the token that two neighbours make, by open addressing."""

    def __init__(self, tokens: list[bytes]) -> None:
        rank = {t: i for i, t in enumerate(tokens)}
        halves = ((rank.get(t[:k], -1), rank.get(t[k:], -1), i) for i, t in enumerate(tokens) for k in range(1, len(t)))
        found = np.fromiter((x for own in halves if min(own) >= 0 for x in own), np.int64).reshape(-1, 3)
        a, b, made = found.T
        self.bits = max(4, (2 * len(found)).bit_length())
        self.keys, self.made = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        keys, slot = a << 32 | b, self.slot(a << 32 | b)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]  # of several keys for one slot the last stays
            done = self.keys[slot] == keys
            self.made[slot[done]] = made[done]
            keys, made, slot = keys[~done], made[~done], (slot[~done] + 1) % len(self.keys)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of merged pairs, NONE where a pair makes no token or a side is padding."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        out, open_at = np.full(len(keys), NONE, np.int32), np.flatnonzero(keys >= 0)
        slot = self.slot(keys[open_at])
        while len(open_at):
            there = self.keys[slot]
            hit = there == keys[open_at]
            out[open_at[hit]] = self.made[slot[hit]]
            go = ~hit & (there >= 0)
            open_at, slot = open_at[go], (slot[go] + 1) % len(self.keys)
        return out.reshape(left.shape)


class Encoder:
    def __init__(self, tokens: list[bytes], pattern: str = PATTERN) -> None:
        self.tokens, self.split = tokens, regex.compile(pattern)
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.pairs = PairTable(tokens)
        self.bytes = np.array([self.whole[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Finished rows of pieces of similar length with their numbers."""
        size = np.array([len(p) for p in pieces])
        rows = np.full((len(pieces), size.max()), -1, np.int32)
        rows[np.arange(size.max()) < size[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        number, ranks = np.arange(len(pieces)), self.pairs.ranks(rows[:, :-1], rows[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            go = best != NONE
            yield number[~go], rows[~go]
            rows, ranks, number, at, best = rows[go], ranks[go], number[go], at[go], best[go]
            if not len(rows):
                return
            line, column = np.arange(len(rows)), np.arange(rows.shape[1] - 1)
            rows[line, at] = best
            rows = np.take_along_axis(rows, column + (column > at[:, None]), 1)
            column = column[:-1]
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), 1)
            for i, ok in ((at - 1, at > 0), (at, at < rows.shape[1] - 1)):
                ranks[line[ok], i[ok]] = self.pairs.ranks(rows[line[ok], i[ok]], rows[line[ok], i[ok] + 1])

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Tokens of one long piece, its pairs in a heap by rank and place."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.ranks(ids[:-1], ids[1:])
        heap = [(int(ranks[i]), int(i), int(i) + 1) for i in np.flatnonzero(ranks != NONE)]
        heapq.heapify(heap)
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        join = lambda a, b: self.whole.get(self.tokens[ids[a]] + self.tokens[ids[b]])
        while heap:
            rank, a, b = heapq.heappop(heap)
            if ids[a] < 0 or after[a] != b or join(a, b) != rank:
                continue
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[a] < len(ids):
                before[after[a]] = a
            for x, y in ((before[a], a), (a, after[a])):
                if x >= 0 and y < len(ids) and (made := join(x, y)) is not None:
                    heapq.heappush(heap, (made, x, y))
        return np.array([i for i in ids if i >= 0], np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Add the tokens of new pieces to the known ones."""
        rows: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.whole.get(raw)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                self.known[piece] = self.merge_long(raw).astype("<u4").tobytes()
            else:
                rows.setdefault((len(raw) - 1).bit_length(), []).append(piece)
        for bits, own in rows.items():
            step = max(1, (1 << 22) >> bits)
            for first in range(0, len(own), step):
                part = own[first : first + step]
                for numbers, ids in self.merge_rows([p.encode() for p in part]):
                    raw, ends = ids[ids >= 0].astype("<u4").tobytes(), np.cumsum((ids >= 0).sum(1)) * 4
                    self.known.update(zip((part[i] for i in numbers.tolist()), (raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces = [self.split.findall(t or "") for t in texts]
        if len(self.known) > PIECES_KEPT:
            self.known = {}
        self.learn(set().union(*pieces).difference(self.known))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def _mapped(docs: DataFrame, source: str, out: str, keep: list[str] | None, make) -> DataFrame:
    kept = [c for c in (docs.columns if keep is None else keep) if c != out]
    rows = docs.select(*kept, docs[source].alias("_source"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), f"{out} binary"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for block in blocks(batch, "_source", 2 << 20):
                made = pa.array(convert(block["_source"].to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), made], names=[*kept, out])

    return rows.mapInArrow(run, schema)


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", pattern: str = PATTERN, keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with its ``tokens``."""
    return _mapped(docs, text, "tokens", keep, lambda: Encoder(tokens, pattern).encode)


def decode(docs: DataFrame, tokens: list[bytes], keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with ``decoded``, the bytes its ``tokens`` stand for."""
    text_of = lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
    return _mapped(docs, "tokens", "decoded", keep, lambda: lambda column: [text_of(ids) for ids in column])
