"""An interpolated modified Kneser-Ney bigram model of a corpus.

Spark counts words and word pairs; the counts stay in the shared folder as sorted
arrays of hashes that every worker memory-maps, so a task holds only the pages it
reads.  Probabilities follow from the counts at scoring time:

    p(w | v) = max(c(v w) - D, 0) / c(v) + g(v) * p(w)
    p(w)     = max(n(w) - E, 0) / n + g / (V + 1)

where n(w) is the number of different words seen before w, and the discounts D and
E depend on whether a count is 1, 2 or more.  A text begins after a start mark and
ends with an end mark, which counts as a token.  A word that was never seen has the
probability of one more word in the vocabulary of V.

A null text is an empty one: just its end mark.  A model of no texts at all gives
every token the probability 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.counts import RUNS, Arrays, Tally, bounds, gathered, merged, pack, runs, summaries, summary, total, write_counts
from sensorlake.llm.storage import new_folder, stage, write_array
from sensorlake.llm.words import blocks, hashed_words

START, END = np.uint64(1), np.uint64(2)
#: Of each word: followers seen once, twice, more often; different words before it.
STATS = ("once", "twice", "more", "before")
SCORES = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's start mark, words and end mark, in one sequence; and where each text starts."""
    words, sizes = hashed_words(texts)
    starts = np.r_[0, np.cumsum(sizes + 2)]
    out = np.empty(starts[-1], np.uint64)
    inside = np.ones(len(out), bool)
    inside[starts[:-1]] = inside[starts[1:] - 1] = False
    out[starts[:-1]], out[starts[1:] - 1], out[inside] = START, END, words
    return out, starts[:-1]


@dataclass
class PairKeys:
    """Two positions in a vocabulary of ``size`` words as one number, scrambled within its bits."""

    size: int
    factors = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

    @property
    def bits(self) -> int:
        return max(8, (self.size**2).bit_length())

    def _turn(self, x: np.ndarray, first: int, second: int) -> np.ndarray:
        mask = np.uint64((1 << self.bits) - 1)
        x = (x * np.uint64(first)) & mask
        return ((x ^ (x >> np.uint64((self.bits + 1) // 2))) * np.uint64(second)) & mask

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._turn(left.astype(np.uint64) * np.uint64(self.size) + right.astype(np.uint64), *self.factors)

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = (pow(f, -1, 1 << 64) for f in self.factors)
        return np.divmod(self._turn(keys, second, first), np.uint64(self.size))


def discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4.

    Where one of these numbers is 0, as in tiny corpora, every count is discounted by a half.
    """
    if not n[:4].all():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


def apply(discount: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - discount[np.minimum(counts, 3).astype(np.int64)], 0)


@dataclass
class Model:
    vocabulary: Arrays
    pairs: Arrays
    n_texts: int
    n_tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Of each text: tokens, known tokens, training tokens, log10 probability by word frequencies and by the model."""
        tokens, starts = token_hashes(texts)
        words, place = np.unique(tokens, return_inverse=True)
        at = self.vocabulary.find(words)  # in order, but for the -1 of unknown words
        known = at >= 0
        of = lambda name: np.bincount(np.flatnonzero(known), self.vocabulary.take(name, np.uint64, at[known]), len(at))
        size, n_pairs = int(self.vocabulary.starts[-1]), max(1, int(self.pairs.starts[-1]))
        distinct = max(0, size - 1)  # without the start mark
        seen, before = of("counts"), of("before")
        base = np.log10((seen + 0.1) / (self.n_tokens + 0.1 * (distinct + 1)))
        single = apply(self.word_discounts, before) / n_pairs + self.word_rest / (distinct + 1)
        held = sum(of(name) * d for name, d in zip(STATS, self.pair_discounts[1:]))
        rest = np.divide(held, seen, out=np.ones(len(seen)), where=seen > 0)

        left, right = place[:-1], place[1:]
        p = rest[left] * single[right]
        both = np.flatnonzero(known[left] & known[right])
        keys, back = np.unique(PairKeys(size).join(at[left[both]], at[right[both]]), return_inverse=True)
        found = self.pairs.find(keys)
        counts = np.zeros(len(keys))
        counts[found >= 0] = self.pairs.take("counts", np.uint64, found[found >= 0])
        p[both] += apply(self.pair_discounts, counts)[back] / seen[left[both]]

        scored, p = np.ones(len(tokens)), np.r_[1, p]
        scored[starts], p[starts] = 0, 1
        add = lambda x: np.add.reduceat(x * scored, starts)
        return [
            add(scored).astype(np.int64),
            add(known[place]).astype(np.int64),
            np.full(len(starts), self.n_tokens),
            add(base[place]),
            add(np.log10(p)),
        ]


def train(docs: DataFrame, text: str = "text", parts: int | None = None) -> Model:
    """Count the words and word pairs of all texts into ``parts`` stored arrays (default: the shuffle partitions)."""
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder, firsts = new_folder(spark, "language-model"), bounds(parts, 64)
    texts = docs.select(docs[text].cast("string").alias("text"))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for block in blocks(batch, "text"):
                tally.add(token_hashes(block["text"])[0])
        yield from runs(0, *tally.settle(), firsts)

    words = summaries(write_counts(texts.mapInArrow(count_words, RUNS), f"{folder}/words", firsts), parts)
    vocabulary = Arrays(f"{folder}/words", words[:, 0].tolist(), firsts)
    ids = vocabulary.starts
    join, pair_firsts = PairKeys(int(ids[-1])), bounds(parts, PairKeys(int(ids[-1])).bits)

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for block in blocks(batch, "text"):
                tokens, starts = token_hashes(block["text"])
                distinct, place = np.unique(tokens, return_inverse=True)
                at = vocabulary.find(distinct)[place]
                tally.add(np.delete(join.join(at[:-1], at[1:]), starts[1:] - 1))
        yield from runs(0, *tally.settle(), pair_firsts)

    def followers(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        left, right = join.split(keys)
        for kind, own in enumerate((left[counts == 1], left[counts == 2], left[counts > 2], right)):
            yield from runs(kind, *total(own, np.ones(len(own), np.int64)), ids[:-1].astype(np.uint64))

    made = stage(write_counts(texts.mapInArrow(count_pairs, RUNS), f"{folder}/pairs", pair_firsts, followers), "word-pairs")
    pairs = summaries(made, parts)

    def write_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, part, keys, counts in merged(batches):
            dense = np.zeros(ids[part + 1] - ids[part], np.uint64)
            dense[keys.astype(np.int64) - ids[part]] = counts
            write_array(f"{folder}/words/{STATS[kind]}-{part:05d}", dense)
            if STATS[kind] == "before":
                yield summary(part, counts)

    empty = spark.createDataFrame([(k, p, pack(np.empty(0)), pack(np.empty(0))) for k in range(4) for p in range(parts)], RUNS)
    before = summaries(gathered(made.where("kind >= 0").union(empty), parts).mapInArrow(write_stats, RUNS), parts)[:, 2:].sum(0)
    word_discounts = discounts(before)
    n_pairs, n_tokens = int(pairs[:, 0].sum()), int(pairs[:, 1].sum())
    rest = float(word_discounts[1] * before[0] + word_discounts[2] * before[1] + word_discounts[3] * before[2:].sum())
    return Model(
        vocabulary,
        Arrays(f"{folder}/pairs", pairs[:, 0].tolist(), pair_firsts),
        int(words[:, 1].sum()) - n_tokens,
        n_tokens,
        discounts(pairs[:, 2:].sum(0)),
        word_discounts,
        rest / n_pairs if n_pairs else 1.0,
    )


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with the columns of :data:`SCORES`."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in SCORES]
    rows = docs.select(*kept, docs[text].cast("string").alias("_scored"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), *(f"{n} {t}" for n, t in SCORES.items())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_scored"):
                arrays = [block[c] for c in kept] + [pa.array(x) for x in model.scores(block["_scored"])]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *SCORES])

    return rows.mapInArrow(run, schema)
