"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a period: words one period apart are equal, and no
neighbouring word continues it.  All runs of a text are found from its suffix array.
Suffixes that begin with the same ``depth`` words form an interval of the array.  Two of
them that stand ``depth`` words apart in the text are a square: the same words twice.  A
square is met from the suffixes outside the interval's largest part, by a look at where
the text ``depth`` words before and after them is sorted, so no tree is built.  Squares are
then moved to the left, word by word in effect, as far as the period holds.

Words of different texts never count as equal, so many texts are handled at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.words import SPACES, blocks, spans, text_bytes

#: Fewest words of a run, and fewest periods: four, so that lists and refrains of normal prose stay.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def symbols(letters: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A number for each word, equal for equal words of one text only; ``letters`` holds the words without gaps."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    words = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return texts << 32 | words.dictionary_encode().indices.to_numpy().astype(np.int64)


def heads(keys: np.ndarray) -> np.ndarray:
    """Whether each of some sorted keys is the first of its kind."""
    return np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]])


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each ``k`` ranks that are equal where the next ``2**k`` words are; the last ranks all differ."""
    order = np.argsort(words, kind="stable")
    first = heads(words[order])
    places = np.arange(len(words))
    rank = np.full(len(words) + 1, -1, np.int32)  # the place after the last word equals nothing
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    levels = [rank]
    shared = ~(first & np.append(first[1:], True))
    active = order[shared]
    while len(active):
        rank, step = levels[-1], 1 << (len(levels) - 1)
        key = rank[active].astype(np.int64) << 32 | (rank[np.minimum(active + step, len(words))] + 1)
        sorting = np.argsort(key, kind="stable")
        active, key = active[sorting], key[sorting]
        group = heads(key >> 32)
        places = np.arange(len(active))
        places = (key >> 32) + places - np.maximum.accumulate(np.where(group, places, 0))
        first = heads(key)
        order[places] = active
        rank = rank.copy()
        rank[active] = np.maximum.accumulate(np.where(first, places, 0))
        levels.append(rank)
        active = active[~(first & np.append(first[1:], True))]
    return order, levels


def common_words(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words each suffix of the array shares with the one before it; 0 at both ends."""
    shared = np.zeros(len(order) + 1, np.int32)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    one, other, size = order[at - 1], order[at], np.zeros(len(at), np.int32)
    for k in reversed(range(len(levels) - 1)):
        same = levels[k][one + size] == levels[k][other + size]
        size[same] += 1 << k
    shared[at] = size
    return shared


def intervals(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place, and place after the last, of the interval that each boundary ``at`` divides."""
    least = [shared]  # over the next 2**k boundaries
    while least[-1].any():
        width, wide = 1 << (len(least) - 1), np.zeros_like(shared)
        np.minimum(least[-1][:-width], least[-1][width:], out=wide[:-width])
        least.append(wide)
    low, high, depth = at.copy(), at + 1, shared[at]
    for k in reversed(range(len(least) - 1)):
        fits = (low >= 1 << k) & (least[k][low - (1 << k)] >= depth)
        low[fits] -= 1 << k
        fits = least[k][np.minimum(high, len(shared) - 1)] >= depth
        high[fits] += 1 << k
    return low - 1, high


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def squares(order: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of squares that the next word ends, at least one for each run of ``LEAST_PERIODS`` periods.

    A run's repeated words occur once a period, so smaller intervals need no look.
    """
    shared, place = common_words(order, levels), levels[-1]
    at = np.flatnonzero(shared)
    low, high = intervals(shared, at)
    enough = high - low >= LEAST_PERIODS
    at, low, high = at[enough], low[enough], high[enough]
    depth = shared[at].astype(np.int64)
    sorting = np.lexsort((at, depth, low))
    at, low, high, depth = at[sorting], low[sorting], high[sorting], depth[sorting]
    first = heads(low << 32 | depth)
    end = np.where(np.append(first[1:], True)[: len(at)], high, np.append(at[1:], 0)[: len(at)])
    # The part before an interval's first boundary comes as a further row of it.
    part = lambda rows, extra: np.concatenate([rows, extra[first]])
    owner = part(np.cumsum(first) - 1, np.cumsum(first) - 1)
    start, end, low, high, depth = part(at, low), part(end, at), part(low, low), part(high, high), part(depth, depth)
    by_size = np.lexsort((end - start, owner))
    small = by_size[~np.append(heads(owner[by_size])[1:], True)[: len(by_size)]]  # all but each interval's largest
    row = np.repeat(small, (end - start)[small])
    suffix = order[ranges(start[small], (end - start)[small])]
    found = []
    for other, begin in ((suffix + depth[row], suffix), (suffix - depth[row], suffix - depth[row])):
        sorted_at = place[np.clip(other, -1, len(order))]
        apart = (sorted_at >= low[row]) & (sorted_at < high[row]) & ((sorted_at < start[row]) | (sorted_at >= end[row]))
        found.append(np.stack([begin, depth[row]])[:, apart])
    return tuple(np.concatenate(found, 1))


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run, by start and period; ``words`` as :func:`symbols` gives them."""
    order, levels = sort_suffixes(words)
    start, period = squares(order, levels)
    end = start + 2 * period
    for k in reversed(range(len(levels))):  # move by 2**k words at once
        before = np.maximum(start - (1 << k), -1)
        start = np.where(levels[k][before] == np.where(before < 0, -2, levels[k][before + period]), before, start)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    sorting = np.lexsort((period, end, start))  # the same run is also found with multiples of its period
    start, end, period = start[sorting], end[sorting], period[sorting]
    own = heads(start << 32 | end)
    start, end, period = start[own], end[own], period[own]
    sorting = np.lexsort((period, start))
    return start[sorting], (end - start)[sorting], period[sorting]


def without_repeats(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words joined by spaces, without those that a run repeats."""
    data, at = text_bytes(texts, lower=False)
    starts, ends = spans(data, at, SPACES)
    bounds = np.searchsorted(starts, at)  # of each text's words
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    start, length, period = find_runs(symbols(data[~SPACES[data]], ends - starts, owner))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    last = np.append(owner[kept][1:] != owner[kept][:-1], True)[: len(kept)]
    # A kept word takes the space after it along, except the last of its text.
    change = np.zeros(len(data) + 2, np.int8)
    change[starts[kept]] += 1
    change[ends[kept] + ~last] -= 1
    taken = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    joined = np.where(SPACES[data], np.uint8(0x20), data)[taken]
    sizes = np.concatenate([[0], np.cumsum(taken)])[at]
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(joined)])
    first = np.searchsorted(start, bounds).astype(np.int32)
    start = start - bounds[owner[start]]
    runs = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (start, length, period)], fields=list(RUN_TYPE))
    return pa.ListArray.from_arrays(pa.array(first), runs), collapsed.cast(pa.string())


def collapse(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with its ``runs`` and its ``collapsed`` text.

    ``runs`` lists runs of ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words or more by start, in
    words from 0.  ``collapsed`` keeps one period of each.  Words are told apart by case; a null text
    has no words.  A column of one of these two names is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), f"runs array<{RUN}>", "collapsed string"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_read", 4 << 20):
                yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), *without_repeats(block["_read"])], names=[*kept, "runs", "collapsed"])

    return docs.select(*kept, docs[text].cast("string").alias("_read")).mapInArrow(run, schema)
