"""Runs of repeated words against a search for every period."""

from __future__ import annotations

import random

from sensorlake.llm import repeats


def plain_runs(words: list[str]) -> tuple[list[tuple[int, int, int]], str]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period) and end > at:
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    repeated = {i for (start, size), period in found.items() for i in range(start + period, start + size)}
    runs = [(start, size, period) for (start, size), period in found.items()]
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_equal_a_search_for_every_period(spark) -> None:
    draw = random.Random(1)
    texts = [None, "", " \n", "a", "a a a a a a", "A a A a a a a a", "x " * 3000, "été   " * 9]
    for _ in range(400):
        words = draw.choices(["ab", "cc", "Dé", "e"][: draw.randint(1, 4)], k=draw.choice([0, 1, 5, 20, 60]))
        for _ in range(draw.randint(0, 2)):
            unit = draw.choices("abc", k=draw.randint(1, 5))
            words += unit * draw.randint(2, 6) + unit[: draw.randint(0, 5)]
        texts.append(draw.choice(["", " ", "\n\t"]) + draw.choice([" ", "  \t"]).join(words) + draw.choice(["", " "]))
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "b " * 8, None)], "doc_id bigint, text string, _letters string")
    found = repeats.collapse(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        runs, rest = plain_runs([w.decode() for w in (row.text or "").encode().split()])
        assert ([tuple(r) for r in row.runs], row.collapsed) == (runs, rest), row


def test_an_empty_table_and_columns_of_the_results_names(spark) -> None:
    docs = spark.createDataFrame([("a " * 7, 1, "x")], "text string, runs int, collapsed string")
    row = repeats.collapse(docs).first()
    assert (row.collapsed, [tuple(r) for r in row.runs]) == ("a", [(0, 7, 1)])
    assert repeats.collapse(docs.limit(0)).count() == 0
