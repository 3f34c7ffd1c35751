"""Archives written and read back, in stretches that cut through records."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter

import pytest

from sensorlake.llm import warc
from sensorlake.llm.storage import new_folder

RECORD = "WARC/1.0\r\nWARC-Type: response\r\ncontent-length:{}\r\n\r\n{}\r\n\r\n"  # made up for the test
INSIDE = "\r\n\r\n" + RECORD.format(3, "abc")


@pytest.fixture
def small_reads(spark):
    names = {"spark.sql.files.maxPartitionBytes": "20011", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name in names:
        spark.conf.unset(name)


def test_pages_come_back_with_revisits_of_equal_payloads(spark, small_reads) -> None:
    draw = random.Random(3)
    kinds = [
        lambda: None,
        lambda: "",
        lambda: "x" * draw.randint(0, 3000),
        lambda: "é\r\n" * draw.randint(1, 90),
        lambda: "same" * 400,
        lambda: "x" * 500 + INSIDE * draw.randint(1, 200) + draw.choice(["", "\r\n", "\nWARC/1.", "\r\n\r\n"]),
    ]
    rows = [(i, draw.choice([None, "http://x/", "http://a/ b\nWARC/1.1\r\nx"]), draw.choice(kinds)()) for i in range(200)]
    rows += [rows[4], (None, None, "same" * 400)]
    last: dict[str, int] = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    want: Counter = Counter()
    for i, _, html in rows:
        raw = (html or "").encode()
        again = len(raw) >= 1000 and last[html] != i
        want[i, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", last[html] if again else None, None if again else raw] += 1
    folder = new_folder(spark, "warc")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    warc.write(pages, folder, name="page_id", payload="html")
    number = lambda text: None if text is None else int(text)
    found = warc.captures(warc.read(spark, folder)).collect()
    payload = lambda r: None if r.payload is None else bytes(r.payload)
    assert Counter((number(r.name), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to), payload(r)) for r in found) == want


def test_compressed_damaged_and_empty_archives(spark, tmp_path) -> None:
    good = "".join(RECORD.format(n, "y" * n) for n in (0, 5, 70))
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(RECORD.format(n, "z" * n).encode()) for n in (1, 2)))
    (tmp_path / "b.warc").write_text(good + RECORD.format(99, "cut off"), newline="")
    (tmp_path / "c.warc").write_text(good + RECORD.format(4, "longer") + good, newline="")
    (tmp_path / "d.warc").write_text("no archive" + INSIDE, newline="")
    (tmp_path / "e.warc").write_text("")
    found = Counter((r.file[-6:], len(r.content)) for r in warc.read(spark, str(tmp_path)).collect())
    assert {k: n for k, n in found.items() if k[0] != "c.warc"} == {("arc.gz", 1): 1, ("arc.gz", 2): 1, ("b.warc", 0): 1, ("b.warc", 5): 1, ("b.warc", 70): 1}
    assert found["c.warc", 0] == found["c.warc", 5] == found["c.warc", 70] == 1


def test_no_pages_give_no_records(spark) -> None:
    folder = new_folder(spark, "warc")
    warc.write(spark.createDataFrame([], "id bigint, url string, payload string"), folder)
    assert warc.captures(warc.read(spark, folder)).count() == 0
