"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors: 8 lanes modulo 2**64 with any value, which tell texts
apart, and 128 lanes modulo 2**16 that hold +1 or -1, from which the number of
paragraphs two texts share can be estimated.  So the order of paragraphs does not
matter, a paragraph is inserted or deleted by adding or subtracting its vector, and
fingerprints of parts sum to that of the whole.  A null text counts as an empty one,
which is a single empty paragraph.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import mix

EXACT, SIGNS = 8, 128
PARAGRAPHS_AT_ONCE = 1 << 15


def vectors(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    seeds = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, paragraphs)), ">u8").astype(np.uint64).reshape(-1, 2)
    lane = np.arange(EXACT, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    exact = mix(mix(seeds[:, :1] + lane) ^ seeds[:, 1:])
    bits = np.unpackbits(mix(seeds ^ np.uint64(0xA5A5A5A5A5A5A5A5)).view(np.uint8), axis=1)
    return exact, bits.astype(np.int16) * 2 - 1


def hash_texts(texts: list[str | None]) -> list[str]:
    """Fingerprints as base64 text."""
    parts = [(t or "").encode().split(b"\n") for t in texts]
    exact, signs = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), SIGNS), np.int16)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    flat = [p for own in parts for p in own]
    for first in range(0, len(flat), PARAGRAPHS_AT_ONCE):
        e, s = vectors(flat[first : first + PARAGRAPHS_AT_ONCE])
        rows, starts = np.unique(owner[first : first + PARAGRAPHS_AT_ONCE], return_index=True)
        exact[rows] += np.add.reduceat(e, starts)
        signs[rows] += np.add.reduceat(s, starts, dtype=np.int16)
    return [base64.b64encode(e.tobytes() + s.tobytes()).decode() for e, s in zip(exact, signs)]


def _lanes(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw, np.uint64, EXACT), np.frombuffer(raw, np.int16, offset=8 * EXACT)


def combine(one: str, other: str, remove: bool = False) -> str:
    """Fingerprint of both texts' paragraphs together, or of the first's without the second's."""
    (a, b), (c, d) = _lanes(one), _lanes(other)
    return base64.b64encode((a - c if remove else a + c).tobytes() + (b - d if remove else b + d).tobytes()).decode()


def likenesses(one: Iterable[str], other: Iterable[str]) -> np.ndarray:
    """Estimated shares of common paragraphs, 1 for equal fingerprints, with an error of some 0.1."""
    pairs = [(_lanes(a)[1], _lanes(b)[1]) for a, b in zip(one, other)]
    a, b = (np.array([p[i] for p in pairs], float).reshape(-1, SIGNS) for i in (0, 1))
    size = (a * a).sum(1) + (b * b).sum(1)
    return np.clip(np.divide(2 * (a * b).sum(1), size, out=np.ones(len(a)), where=size > 0), 0, 1)


def fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with the fingerprints of text columns: ``{text column: new column}``."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in columns.values()]
    texts = [docs[c].cast("string").alias(f"_text{i}") for i, c in enumerate(columns)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), *(f"`{n}` string" for n in columns.values())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array(hash_texts(batch[f"_text{i}"].to_pylist()), pa.string()) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made], names=[*kept, *columns.values()])

    return docs.select(*kept, *texts).mapInArrow(run, schema)


def likeness(one: str | Column, other: str | Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null where either is null."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        there = a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False)
        out = np.full(len(a), np.nan)
        out[there] = likenesses(a.filter(pa.array(there)).to_pylist(), b.filter(pa.array(there)).to_pylist())
        return pa.array(out, mask=~there)

    return compare(one, other)
