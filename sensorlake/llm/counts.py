"""Counts of 64-bit keys over a whole corpus, kept as sorted arrays that tasks memory-map.

Tasks count their own keys first and send them as compressed sorted runs, one per
part of the key range.  A part is merged by one task and written as raw arrays in
the shared folder.  Keys must be spread evenly over ``bits`` bits, so that no part
outgrows the others however often a single key occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sensorlake.llm.storage import map_array, write_array

RUNS = "kind int, part int, keys binary, counts binary"
RUN_SCHEMA = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Numbers by byte plane, compressed; most planes are nearly constant."""
    return zstandard.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Counts of one task, merged whenever as many keys wait as are held."""

    def __init__(self) -> None:
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.waiting.append(total(keys, np.ones(len(keys), np.int64) if counts is None else counts))
        if sum(len(k) for k, _ in self.waiting) > max(1 << 20, len(self.keys)):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [(self.keys, self.counts), *self.waiting]
        self.keys, self.counts = total(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        self.waiting = []
        return self.keys, self.counts


def bounds(parts: int, bits: int) -> np.ndarray:
    """First key of each part of ``bits``-bit keys."""
    return np.array([-(-(i << bits) // parts) for i in range(parts)], np.uint64)


def runs(kind: int, keys: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys with counts as rows of one run per part that has any; keys are sent as differences."""
    cuts = [*np.searchsorted(keys, firsts).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            row = [[kind], [part], [pack(np.diff(keys[a:b], prepend=np.uint64(0)))], [pack(counts[a:b])]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, RUN_SCHEMA.types)], schema=RUN_SCHEMA)


def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sums of runs that arrive sorted by kind and part."""
    at, tally = None, Tally()
    for batch in batches:
        for row in batch.to_pylist():
            if (here := (row["kind"], row["part"])) != at:
                if at:
                    yield *at, *tally.settle()
                at, tally = here, Tally()
            tally.add(np.cumsum(unpack(row["keys"]), dtype=np.uint64), unpack(row["counts"]).astype(np.int64))
    if at:
        yield *at, *tally.settle()


def gathered(rows: DataFrame, parts: int) -> DataFrame:
    """Runs of one part together and in order."""
    return rows.repartition(parts, "kind", "part").sortWithinPartitions("kind", "part")


@dataclass
class Arrays:
    """Arrays stored in parts: ``sizes[i]`` numbers in part ``i`` of each name, ``firsts`` the least key of each part."""

    folder: str
    sizes: list[int]
    firsts: np.ndarray
    open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"open": {}}

    @property
    def starts(self) -> np.ndarray:
        return np.r_[0, np.cumsum(self.sizes, dtype=np.int64)]

    def part(self, name: str, kind: type, i: int) -> np.ndarray:
        if (name, i) not in self.open:
            self.open[name, i] = map_array(f"{self.folder}/{name}-{i:05d}", kind, self.sizes[i])
        return self.open[name, i]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of sorted keys over all parts, -1 for those that are not there."""
        out, starts = np.full(len(keys), -1, np.int64), self.starts
        cuts = [*np.searchsorted(keys, self.firsts).tolist(), len(keys)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and self.sizes[i]:
                own = self.part("keys", np.uint64, i)
                at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
                out[a:b] = np.where(own[at] == keys[a:b], at + starts[i], -1)
        return out

    def take(self, name: str, kind: type, at: np.ndarray) -> np.ndarray:
        """Numbers at sorted positions; 0 where the position is negative."""
        out, starts = np.zeros(len(at), kind), self.starts
        cuts = np.searchsorted(at, starts).tolist()
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                out[a:b] = self.part(name, kind, i)[at[a:b] - starts[i]]
        return out


def summary(part: int, counts: np.ndarray) -> pa.RecordBatch:
    """A row about one finished part: its size, its sum and how many counts are 1, 2, 3, 4 or more."""
    seen = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:]
    row = [[-1], [part], [b""], [pack(np.array([len(counts), counts.sum(), *seen]))]]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, RUN_SCHEMA.types)], schema=RUN_SCHEMA)


def summaries(rows: DataFrame, parts: int) -> np.ndarray:
    """The summary of each part, collected: a few numbers for each."""
    out = np.zeros((parts, 7), np.int64)
    for row in rows.where("kind = -1").select("part", "counts").collect():
        out[row["part"]] = unpack(row["counts"])
    return out


def write_counts(rows: DataFrame, folder: str, firsts: np.ndarray, extra: Callable | None = None) -> DataFrame:
    """Merge runs into stored ``keys`` and ``counts``; a summary row for each part, and the rows ``extra`` makes of it.

    The files exist once the returned frame has been computed.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part, keys, counts in merged(batches):
            write_array(f"{folder}/keys-{part:05d}", keys)
            write_array(f"{folder}/counts-{part:05d}", counts.astype(np.uint64))
            yield summary(part, counts)
            if extra:
                yield from extra(keys, counts)

    return gathered(rows, len(firsts)).mapInArrow(write, RUNS)
