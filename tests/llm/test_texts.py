"""Operators that judge each text by itself, against plain versions of the same rules."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sensorlake.llm import bpe, decontamination, license_scan, multiset_hash, personal_data
from sensorlake.llm.queries import tokens_of_folder

TEXTS = [None, "", " ", "a" * 3000, "Grüße  an\nalle \x1c x", "it's 12 o'clock,  isn't it?\n\n\tYes", "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, tokens int").cache()


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(docs) -> None:
    tokens = tokens_of_folder(os.environ["TOKENIZER_DIR"])
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, tokens), tokens).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert np.frombuffer(row.tokens, "<u4").tolist() == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_fingerprints_ignore_order_and_add_up(docs) -> None:
    one, turned, other, both, part = multiset_hash.hash_texts(["a\nb\nb", "b\na\nb", "a\nb", "a\nb\nb\nc", "c"])
    assert one == turned != other
    assert multiset_hash.combine(one, part) == both and multiset_hash.combine(both, part, remove=True) == one
    rows = multiset_hash.fingerprints(docs, {"text": "print"}).collect()
    assert len({r["print"] for r in rows}) == len({t or "" for t in TEXTS})
    near = multiset_hash.likenesses([one, one], [one, multiset_hash.hash_texts(["x\ny\nz"])[0]])
    assert near[0] == 1 and near[1] < 0.5


def test_item_search_equals_the_plain_edit_distance() -> None:
    draw = random.Random(5)
    for _ in range(100):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (70, 90))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert decontamination.Pattern(item, 3).search(text) == (min(row), row.index(min(row)))


def test_benchmark_items_are_found_with_small_edits_only(spark, docs) -> None:
    item = "What is the boiling point of water at the top of a mountain that is 3000 metres high?"
    texts = {1: f"x {item} y", 2: item.upper().replace("WATER", "WATRE"), 3: item[:40], 4: None, 5: item.replace(" ", "\n")}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    found = {r.doc_id: [(m.item_id, m.edits) for m in r.matches] for r in decontamination.find_items(table, items).collect()}
    assert found == {1: [("7", 0)], 2: [("7", 2)], 3: [], 4: [], 5: [("7", 0)]}
    assert all(r.matches == [] for r in decontamination.find_items(docs, items.limit(0)).collect())


def test_license_templates_need_their_exact_wording(spark) -> None:
    texts = {
        1: "Released under the terms of the MIT License.",
        2: "released under the apache mit license",
        3: "Neither the name of the Example Robot Company nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        4: "MIT-License mit license",
        5: None,
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    rows = license_scan.scan(table, license_scan.PHRASES + license_scan.TEMPLATES).collect()
    found = {r.doc_id: [(f.label, f.first, f.last) for f in r.findings] for r in rows}
    assert found == {1: [("MIT", 0, 7), ("mit", 6, 7)], 2: [("mit", 4, 5)], 3: [("BSD-3-Clause", 0, len(texts[3].split()) - 1)], 4: [("mit", 0, 1), ("mit", 2, 3)], 5: []}


def test_a_licence_that_goes_on_from_another_is_named_alone(spark) -> None:
    plain = lambda template: template.replace("[[", "").replace("]]", "").replace("<<10>>", "the copyright holder")
    two, third = plain(license_scan.BSD_CLAUSES), plain(license_scan.BSD_THIRD_CLAUSE)
    texts = {1: two, 2: f"{two} 3 {third}", 3: f"{two}. {third}", 4: f"{two} this software. {two} {third}", 5: third}
    rows = license_scan.scan(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), license_scan.TEMPLATES).collect()
    labels = {r.doc_id: [f.label for f in r.findings] for r in rows}
    three = ["BSD-3-Clause"] * 2  # the whole licence and its last clause
    assert labels == {1: ["BSD-2-Clause"], 2: three, 3: three, 4: ["BSD-2-Clause", *three], 5: three[:1]}
    assert license_scan.scan(spark.createDataFrame([], "text string"), license_scan.TEMPLATES).count() == 0


def test_license_automaton_equals_patterns(spark) -> None:
    templates = [("a", "x [[y z]] w"), ("b", "<<2>> y w"), ("c", "w"), ("d", "x <<1>> x [[x]]")]
    patterns = {"a": "x( y z)? w", "b": "(. ){0,2}y w", "c": "w", "d": "x( .)? x( x)?"}
    draw = random.Random(6)
    texts = [" ".join(draw.choices("xyzwv", k=draw.randrange(1, 30))) for _ in range(200)]
    rows = license_scan.scan(spark.createDataFrame([(t,) for t in texts], "text string"), templates).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = set()
        for label, pattern in patterns.items():
            for start in range(0, len(r.text), 2):
                ends = [e for e in range(start + 1, len(r.text) + 1, 2) if re.fullmatch(pattern, r.text[start:e])]
                want |= {(label, start // 2, max(ends) // 2)} if ends else set()
        assert {(f.label, f.first, f.last) for f in r.findings} == want, r.text


def test_personal_data_rules_and_redaction(spark) -> None:
    # All addresses and numbers are made up for the test.
    text = "é a.b@mail.example.org, 10.0.0.256 10.0.0.7; card 4539 1488 0343 6467 or 4539148803436468, +1 (555) 010-9999!"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    found = personal_data.find_personal_data(table, None)
    rows = found.select("doc_id", "spans", personal_data.redacted(found.text, found.spans).alias("clean")).orderBy("doc_id").collect()
    assert [(personal_data.KINDS[s.kind], text[s.first : s.last]) for s in rows[0].spans] == [
        ("email", "a.b@mail.example.org"),
        ("ip", "10.0.0.7"),
        ("card", "4539 1488 0343 6467"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert rows[0].clean == "é [EMAIL], 10.0.0.256 [IP]; card [CARD] or 4539148803436468, [PHONE]!"
    assert [(r.spans, r.clean) for r in rows[1:]] == [([], None), ([], "")]


def test_model_finds_numbers_that_run_into_each_other(spark, data_dir) -> None:
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = personal_data.train(docs)
    # The phone and card number are made up for the test; together they fail both rules.
    table = spark.createDataFrame([("ring +1 (617) 555-0123 4539148803436467 now",), ("order 4539148803436468 of 2021",)], "text string")
    found = [[r.text[s.first : s.last] for s in r.spans] for r in personal_data.find_personal_data(table, model).collect()]
    assert "4539148803436467" in found[0] and found[1] == []


def test_model_learns_from_every_candidate(spark) -> None:
    # The card number is made up for the test.
    docs = spark.range(1100).select(F.repeat(F.lit("4539148803436467 or "), 20).alias("text"))
    found = personal_data.labelled_candidates(docs).where(F.col("kind_number") == personal_data.KINDS.index("card")).collect()
    assert {r.label for r in found} == {1.0} and sum(r.weight for r in found) == 22_000


def test_model_finds_a_phone_number_beside_other_numbers(spark, data_dir) -> None:
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = personal_data.train(docs)
    # All numbers and addresses are made up for the test.
    texts = ["+1 (617) 555-0123 10.137.22.204", "ring +1 (617) 555-0123 10.137.22.204 or +1 (617) 555-0199", "é 2021 +1 (617) 555-0123 4539148803436467"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [[(personal_data.KINDS[s.kind], r.text[s.first : s.last]) for s in r.spans] for r in rows] == [
        [("phone", "+1 (617) 555-0123"), ("ip", "10.137.22.204")],
        [("phone", "+1 (617) 555-0123"), ("ip", "10.137.22.204"), ("phone", "+1 (617) 555-0199")],
        [("phone", "+1 (617) 555-0123"), ("card", "4539148803436467")],
    ]


def test_rules_equal_plain_searches_also_in_texts_full_of_matches(spark) -> None:
    draw = random.Random(5)
    pieces = ["a.b@c.org", "@x.y", "a@b", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (826) 555-4081", "+49 30 1", "12", "é", "+", "x1", "\n"]
    texts = ["".join(draw.choice(pieces) + draw.choice([" ", " ", "", ","]) for _ in range(draw.randint(0, 12))) for _ in range(300)]
    texts += [" ".join(f"a{i}@b.de" for i in range(5000)), " ".join(str(draw.randint(10, 99)) for _ in range(60_000)), "1" * 3000]

    def luhn(number: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), None).collect()
    for row in found:
        want = [(m.start(), personal_data.KINDS.index(kind), m.end()) for kind, (pattern, right) in checks.items() for m in re.finditer(pattern, row.text) if right(m[0])]
        assert [(s["first"], s["kind"], s["last"]) for s in row.rule_spans] == sorted(want), row.text[:200]


def test_short_items_match_whole_words_without_edits(spark) -> None:
    items = spark.createDataFrame([("a", "Open  it"), ("b", ""), ("c", None), ("d", "7")], "item_id string, text string")
    texts = ["first open it, then", "reopen it", "open its", "OPEN\nIT", "open at", "17 or 70", "7", None, ""]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), items).collect()
    assert {r.id: [m["item_id"] for m in r.matches] for r in found if r.matches} == {0: ["a"], 3: ["a"], 6: ["d"]}
