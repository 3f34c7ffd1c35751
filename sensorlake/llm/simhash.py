"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two fingerprints of 64 bits with at most ``distance`` differing bits agree in at
least ``8 - distance`` of their 8 bytes.  The index lists fingerprints by position
and value of bytes, several positions at a time: a family of position sets is
chosen so that any ``8 - distance`` positions hold one of the sets.  Fingerprints
that meet in a list are tallied byte by byte; pairs with enough equal bytes are
verified bit by bit.  Lists are read in order and links are reduced to one per
member, so a group of n near copies gives n links, not n * n.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.spread import join_groups, with_pieces
from sensorlake.llm.storage import stage
from sensorlake.llm.words import LOWER, SPACES

WHITE = bytes(np.flatnonzero(SPACES).tolist())
UPPER_TO_LOWER = LOWER.tobytes()
SHINGLES_AT_ONCE = 1 << 14


def fingerprint(text: str | None, words: int) -> int:
    """Majority of each bit over the hashes of all shingles; 0 for a text without words."""
    found = (text or "").encode().translate(UPPER_TO_LOWER).split()  # bytes split at the ASCII white space only
    if not found:
        return 0
    n, votes = max(1, len(found) - words + 1), np.zeros(64, np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        part = range(first, min(n, first + SHINGLES_AT_ONCE))
        hashed = np.array([xxhash.xxh64_intdigest(b" ".join(found[i : i + words]), 42) for i in part], "<u8")
        votes += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with its ``fingerprint``, the 64 bits as a signed integer."""
    kept = [c for c in (docs.columns if keep is None else keep) if c != "fingerprint"]
    rows = docs.select(*kept, docs[text].cast("string").alias("_hashed"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), "fingerprint bigint"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch["_hashed"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found.view(np.int64))], names=[*kept, "fingerprint"])

    return rows.mapInArrow(run, schema)


def position_sets(equal: int) -> list[tuple[int, ...]]:
    """Sets of up to 3 byte positions of which any ``equal`` positions hold one."""
    size, left = min(3, equal), [set(c) for c in combinations(range(8), equal)]
    chosen = []
    while left:
        best = max(combinations(range(8), size), key=lambda c: sum(s.issuperset(c) for s in left))
        chosen.append(best)
        left = [s for s in left if not s.issuperset(best)]
    return chosen


def joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, the least member of each one's group, once the groups of ``a[i]`` and ``b[i]`` are one."""
    while len(a):
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (further := label[label]).tobytes() != label.tobytes():
            label = further
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def linked(prints: np.ndarray, lists: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints in equal lists (neighbours in order): each with the least of its group.

    Pairs that earlier links connect already are passed over, so memory doesn't grow with the number of pairs.
    """
    label, step = np.arange(len(prints)), 1
    a = np.arange(len(prints) - 1)
    while len(a := a[(a + step < len(prints))]) and len(a := a[lists[a] == lists[a + step]]):
        apart = a[label[a] != label[a + step]]
        differing = prints[apart] ^ prints[apart + step]
        equal = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - distance
        near = apart[equal][np.bitwise_count(differing[equal]) <= distance]
        label = joined_labels(label, near, near + step)
        step += 1
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def near_links(prints: DataFrame, distance: int = 4, list_size: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints(fingerprint)`` must be distinct.  A list of more than ``list_size``
    members is split into chunks, and each pair of chunks is compared by itself.
    """
    byte = lambda i: F.shiftright("fingerprint", 8 * i).bitwiseAND(0xFF)
    sets = position_sets(8 - distance)
    lists = [
        sum((F.shiftleft(byte(p), 8 * k) for k, p in enumerate(s)), F.lit(i).cast("bigint") * F.lit(1 << 32)) for i, s in enumerate(sets)
    ]
    index = prints.select("fingerprint", F.explode(F.array(*lists)).alias("list"))
    large = index.groupBy("list").count().where(F.col("count") > list_size)
    large = large.select("list", F.ceil(F.col("count") / list_size).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    )
    parts = index.join(large, "list", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    parts = parts.select("fingerprint", "list", F.explode(pair).alias("pair")).select("fingerprint", F.xxhash64("list", "pair.i", "pair.j").alias("list"))
    parts = parts.repartition("list").sortWithinPartitions("list")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.int64)
        for batch in [*batches, None]:
            if batch is not None:
                rest = np.concatenate([rest, [batch["fingerprint"].to_numpy(), batch["list"].to_numpy()]], axis=1)
            open_at = rest.shape[1] if batch is None else int(np.searchsorted(rest[1], rest[1, -1])) if rest.shape[1] else 0
            a, b = linked(rest[0, :open_at].copy().view(np.uint64), rest[1, :open_at], distance)
            rest = rest[:, open_at:]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return parts.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of each row.

    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits reach, the row's own included.  Equal texts always share it.
    Texts without words, null ones included, have fingerprint 0 and link like any
    other.  Rows without an id are grouped too, but never name a component unless
    all its rows lack one (then it is null).
    """
    rows = stage(fingerprints(docs, text, words, [doc_id]), "fingerprints")
    groups = stage(rows.groupBy("fingerprint").agg(F.min(doc_id).alias("least"), F.count("*").alias("n")), "fingerprint-groups")
    roots = components(near_links(groups.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    joined = groups.join(roots, "fingerprint")
    named = joined.join(joined.groupBy("root").agg(F.min("least").alias("linked_id")), "root").select("fingerprint", "linked_id")
    groups = with_pieces(groups).join(named, "fingerprint", "left")
    groups = stage(groups.select("fingerprint", "pieces", F.coalesce("linked_id", "least").alias("component_id")), "fingerprint-components")
    return join_groups(rows, groups, "fingerprint", by=doc_id).select(doc_id, "fingerprint", "component_id")
