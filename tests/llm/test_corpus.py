"""Operators that compare documents with each other, against brute force over small tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sensorlake.llm import counts, language_model, quality, sharding, simhash, url_filter


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark) -> None:
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "One", "one"]
    for _ in range(12):
        base = draw.choices(words, k=300)
        texts += [" ".join(w if draw.random() > 0.004 else "new" for w in base) for _ in range(12)]
    rows = list(enumerate(texts, 10))
    found = simhash.near_duplicates(spark.createDataFrame([*rows, rows[-1]], "doc_id bigint, text string"), words=4, distance=4).collect()

    def fingerprint(text: str | None) -> int:
        own = (text or "").lower().split()
        hashed = [xxhash.xxh64_intdigest(" ".join(own[i : i + 4]), 42) for i in range(max(1, len(own) - 3))] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))

    prints = {i: fingerprint(t) for i, t in rows}
    least = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            least[i] = min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], least[i]) for i in prints}
    assert 1 < len(set(least.values())) < len(least)


def test_links_within_lists_equal_those_of_all_pairs() -> None:
    draw = np.random.default_rng(5)
    lists = np.sort(draw.integers(0, 6, 400))
    prints = draw.integers(0, 1 << 63, 12).astype(np.uint64)[draw.integers(0, 12, 400)]
    for _ in range(3):
        prints ^= np.uint64(1) << draw.integers(0, 64, 400).astype(np.uint64)
    least = np.arange(400)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (lists[:, None] == lists)
    for _ in range(400):
        least = np.where(near, least, 400).min(1)
    moved = least != np.arange(400)
    a, b = simhash.linked(prints, lists, 4)
    assert 0 < moved.sum() < 400 and a.tolist() == prints[moved].tolist() and b.tolist() == prints[least[moved]].tolist()


def test_model_probabilities_sum_to_one_and_the_baseline_is_exact(spark) -> None:
    texts = ["a b a c", "a b b", None, "C a a b d", "e"]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), parts=3)
    counts = Counter(w for t in texts for w in [*(t or "").lower().split(), "</s>"])
    total = sum(counts.values())
    asked = [*(w for w in counts if w != "</s>"), "unseen"]
    table = spark.createDataFrame([(f"a {w}", w) for w in asked] + [("a", "</s>"), ("", "")], "text string, score string")
    rows = {r.text: r for r in language_model.score(table, model).collect()}
    first = rows["a"].score - 0
    base = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    assert rows["a b"].base_score == pytest.approx(base("a") + base("b") + base("</s>"))
    assert (rows["a unseen"].n_tokens, rows["a unseen"].n_known, rows[""].n_tokens, rows["a"].train_tokens) == (3, 2, 1, total)
    assert rows["a b"].score > rows["a unseen"].score and first < 0


def test_an_empty_corpus_gives_every_text_probability_one(spark) -> None:
    docs = spark.createDataFrame([("a b",)], "text string")
    row = language_model.score(docs, language_model.train(docs.limit(0), parts=2)).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.score) == (0, 0, 0, 0)


def test_quality_keeps_text_like_the_trusted_and_drops_noise(spark) -> None:
    draw = random.Random(1)
    good = [(i, " ".join(draw.choices("the robot arm moves a red cup to its place".split(), k=60)), "en") for i in range(300)]
    noise = [(1000 + i, " ".join(f"{draw.random()}" for _ in range(60)), "en") for i in range(20)]
    docs = spark.createDataFrame([*good, *noise], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.classify(docs, quality.trusted_ids(labels)).where("keep").collect()}
    assert not kept & {i for i, *_ in noise} and len(kept) >= 290
    assert quality.classify(docs, quality.trusted_ids(labels.limit(0))).where("keep").count() == 320


def test_languages_without_enough_trusted_text_lose_no_documents(spark) -> None:
    draw = random.Random(3)
    words = {"en": "the robot arm moves a red cup to its place", "es": "el brazo mueve una taza roja a su sitio", "de": "der arm stellt die rote tasse an ihren platz"}
    rows = [(n * 1000 + i, " ".join(draw.choices(w.split(), k=60)), lang) for n, (lang, w) in enumerate(words.items()) for i in range(300)]
    noise = [(5000 + i, " ".join(f"{draw.random()}" for _ in range(60)), lang) for i, lang in enumerate(["en", None] * 5)]
    docs = spark.createDataFrame([*rows, *noise], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(300), *range(2000, 2005)]], "doc_id bigint, quality int, toxic int")
    found = quality.classify(docs, quality.trusted_ids(labels)).collect()
    kept = Counter(r.lang for r in found if r.keep)
    assert len(found) == 910 and kept["es"] == kept["de"] == 300 and 290 <= kept["en"] <= 300
    assert not any(r.keep for r in found if r.doc_id >= 5000)


def test_limits_rest_on_all_trusted_documents_that_are_not_learnt_from(spark) -> None:
    draw = random.Random(4)
    words = {"en": "the robot arm moves a red cup to its place", "es": "el brazo mueve una taza roja a su sitio"}
    rows = [(i, " ".join(draw.choices(words["es" if i % 10 == 0 else "en"].split(), k=40)), "es" if i % 10 == 0 else "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trusted = quality.trusted_ids(spark.createDataFrame([(i, 1, 0) for i in range(600)], "doc_id bigint, quality int, toxic int"))
    learnt, sample = ({r.doc_id for r in ids.collect()} for ids in quality.split_trusted(trusted, most=50))
    assert len(learnt) == 50 and learnt | sample == set(range(600)) and not learnt & sample
    found = quality.classify(docs, trusted, most=50).collect()
    assert len(found) == 600 and all(r.limit is not None for r in found)  # a tenth of 50 would give neither language a limit


def test_shards_are_even_and_keep_equal_texts_together(spark) -> None:
    texts = [None, "", *(f"text {i // 3}" for i in range(100)), *["copy"] * 60]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, group string"), 7).collect()
    sizes = Counter(r.shard for r in placed)
    assert sorted(r.doc_id for r in placed) == list(range(len(rows))) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    homes = Counter(len({r.shard for r in placed if r.text == f"text {i}"}) for i in range(33))
    assert homes[1] >= 33 - 7
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id bigint, text string"), 7).count() == 0


def test_texts_that_share_rare_lines_meet_in_a_shard(spark) -> None:
    topics = [i % 40 for i in range(800)]
    rows = [(i, f"own line of {i}\ntopic {t}\na line that all texts have, whatever they are about") for i, t in enumerate(topics)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def together(rounds: int) -> float:
        placed = sharding.assign_shards(docs, 8, rounds=rounds).collect()
        counts = Counter((topics[r.doc_id], r.shard) for r in placed)
        sizes = Counter(r.shard for r in placed)
        assert len(placed) == 800 and set(sizes.values()) == {100}
        return sum(max(n for (t, _), n in counts.items() if t == topic) for topic in range(40)) / 800

    assert together(0) < 0.4 and together(3) > 0.6


def test_captures_meet_the_entries_of_their_time(spark) -> None:
    day = lambda n: datetime(2026, 3, 1) + timedelta(days=n)
    changes = [("example.org", day(1), True), ("example.org", day(5), False), ("shop.example.org/sale", day(3), True), ("example.org", day(9), True), (None, day(1), True)]
    captures = [(n, u, d) for u in ("https://www.Example.org/a?b", "http://shop.example.org/sale/x", "http://example.com/", None) for n, d in ((i, day(i)) for i in range(0, 12))]
    captures += [(3, "http://example.org/", None), captures[0]]
    found = url_filter.judge(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"), spark.createDataFrame(changes, "entry string, changed_at timestamp, listed boolean")
    ).collect()
    assert len(found) == len(captures)
    for r in found:
        n, url = (r.page_id if r.fetched_at else -1), (r.url or "").lower()
        domain = "example.org" in url and (1 <= n < 5 or n >= 9)
        want = "shop.example.org/sale" if "sale" in url and n >= 3 else "example.org" if domain else None
        assert (r.blocked, r.entry) == (want is not None, want), r


def test_pipeline_stages_keep_the_columns_and_take_odd_rows(spark, data_dir) -> None:
    docs = spark.read.parquet(str(data_dir / "odd" / "documents.parquet")).selectExpr("*", "1 as keep", "'x' as matches", "2 as spans")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        out = apply(spark, docs, str(data_dir / "odd"))
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()
        assert apply(spark, docs.limit(0), str(data_dir / "odd")).count() == 0


def test_different_texts_that_share_an_id_stay(spark) -> None:
    texts = {"a": "the robot arm moves a red cup", "b": "ein anderer text ohne gemeinsame worte hier"}
    rows = [(2, "b"), (5, "b"), (5, "a"), (9, "a"), (9, "a"), (None, "a")]
    docs = spark.createDataFrame([(i, texts[t], "en", "x", 1) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = lambda docs: sorted(((r.doc_id, r.text[0]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()), key=str)
    assert kept(docs.where("doc_id is not null")) == [(2, "e"), (5, "t")]
    assert kept(docs) == [(2, "e"), (None, "t")]


def test_counts_beyond_32_bits_come_back_whole(spark, tmp_path) -> None:
    keys, many = np.array([3, 9], np.uint64), np.array([1, (1 << 40) + 1])
    firsts = counts.bounds(1, 64)
    rows = spark.createDataFrame([(0, 0, counts.pack(np.diff(keys, prepend=np.uint64(0))), counts.pack(many))], counts.RUNS)
    made = counts.summaries(counts.write_counts(rows, str(tmp_path / "words"), firsts), 1)
    stored = counts.Arrays(str(tmp_path / "words"), made[:, 0].tolist(), firsts)
    assert stored.take("counts", np.uint64, stored.find(keys)).tolist() == many.tolist() and made[0, 1] == many.sum()
