"""Benchmark items that stand in documents, also with small edits.

An item may differ from its copy in a share of its characters.  Split into one piece
more than that many edits, one of its pieces must be in the copy unchanged.  One pass
over a text finds all pieces of all items; where one stands, Myers' bit-parallel
algorithm measures the edit distance of the whole item.

Texts are compared in lower case with single spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

MATCHES = "array<struct<item_id:string,edits:int,first:bigint,last:bigint>>"
MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("edits", pa.int32()), ("first", pa.int64()), ("last", pa.int64())]))
#: Characters of benchmark text that tasks hold at a time; further items take further passes.
BLOCK = 2_000_000


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Pattern:
    """An item for searches with at most ``budget`` edits."""

    def __init__(self, text: str, budget: int) -> None:
        self.size, self.budget, self.masks = len(text), budget, {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def search(self, text: str) -> tuple[int, int]:
        """Fewest edits that turn the item into a part of ``text``, and where that part first ends."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, edits, best = full, 0, self.size, (self.size, 0)
        for end, c in enumerate(text, 1):
            equal = self.masks.get(c, 0)
            across = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | ~(across | plus) & full, plus & across
            edits += bool(up & top) - bool(down & top)
            up, down, equal = up << 1 & full, down << 1 & full, equal | minus
            plus, minus = down | ~(equal | up) & full, up & equal
            if edits < best[0]:
                best = edits, end
        return best


class Matcher:
    def __init__(self, items: list[tuple[str, str]], rate: float, least: int) -> None:
        self.ids, self.least = [i for i, _ in items], least
        self.patterns = [Pattern(t, int(rate * len(t)) if len(t) >= least else 0) for _, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, text), pattern) in enumerate(zip(items, self.patterns)):
            parts = pattern.budget + 1
            for a, b in pairwise(i * len(text) // parts for i in range(parts + 1)):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def matches(self, text: str) -> list[dict]:
        """The closest copy of each item in a normalized text, and which characters it covers."""
        best: dict[int, tuple[int, int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for end, (size, owners) in self.pieces.iter(text):
            for n, offset in owners:
                pattern, begin = self.patterns[n], end + 1 - size - offset
                if pattern.size < self.least and (text[max(0, begin - 1) : begin].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue  # a short item inside a longer word or number
                slot = begin // (pattern.budget + 1)  # two windows that begin so close by cover the same copies
                if (n, slot) in seen or best.get(n, (1,))[0] == 0:
                    continue
                seen.add((n, slot))
                first = max(0, slot * (pattern.budget + 1) - pattern.budget)
                window = text[first : (slot + 1) * (pattern.budget + 1) + pattern.size + pattern.budget]
                edits, last = pattern.search(window)
                if edits <= pattern.budget and edits < best.get(n, (pattern.size,))[0]:
                    best[n] = edits, max(0, first + last - pattern.size), first + last - 1
        return [{"item_id": self.ids[n], "edits": e, "first": a, "last": b} for n, (e, a, b) in sorted(best.items())]


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """All items with any text, in blocks of bounded size."""
    block, held = [], 0
    for row in items.select(items[item_id].cast("string"), items[text].cast("string")).toLocalIterator():
        if own := normalized(row[1]):
            block.append((row[0], own))
            held += len(own)
            if held >= BLOCK:
                yield block
                block, held = [], 0
    if block:
        yield block


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", rate: float = 0.08, least: int = 40
) -> DataFrame:
    """All columns of ``docs`` with ``matches``: the items found in each text with at most ``rate`` edits a character.

    A match has the item's id, the number of edits, and the characters it covers in the normalized text (the first
    one is exact when nothing was inserted or deleted).  Items of fewer than ``least`` characters match without edits
    and between word borders only.  Null and empty items match nothing, null and empty texts have no matches.  Repeated items each match.
    """
    kept = [c for c in docs.columns if c != "matches"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), f"matches {MATCHES}"])
    out = docs.select(*kept)
    blocks = list(item_blocks(items, item_id, item_text)) or [[]]
    for number, block in enumerate(blocks):

        def run(batches: Iterable[pa.RecordBatch], block=block, number=number) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, rate, least) if block else None
            for batch in batches:
                found = [matcher.matches(normalized(t.as_py())) if matcher else [] for t in batch[text]]
                if number:
                    found = [[*old, *new] for old, new in zip(batch["matches"].to_pylist(), found)]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, MATCH_TYPE)], names=[*kept, "matches"])

        out = out.mapInArrow(run, schema)
    return out
