"""Write pages to WARC archives and read archives back, many tasks a file.

A reader that starts in the middle of an archive can't tell a record from text that looks
like one inside a payload.  So tasks first list every place where a record could begin,
and where the next one would begin by its length.  Following these links from the start of
the file, first within each stretch that a task reads and then by doubled jumps from
stretch to stretch, leaves the real records only.

Archives hold WARC 1.0 or 1.1 records, plain or compressed with gzip.  After damage that
breaks the chain of lengths, the rest of a file is not returned, nor is a record that the
file's end cuts off.  A record has to fit into a cell of a DataFrame (2 GB).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.spread import join_groups, with_pieces
from sensorlake.llm.storage import stage

#: Each row of a scan ends where a line begins with a record's magic.
BREAK = "\nWARC/1."
GAP = "\r\n\r\n"
#: From the end of a record's header to the row of the next: a gap before and after the content, and the magic.
AFTER = 2 * len(GAP) + len(BREAK) - 1
#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LINKS = "file string, block bigint, size bigint, at bigint, next bigint, last bigint, broken boolean"
PARTS = "file string, first bigint, at bigint, length bigint, header string, content binary"


def write(pages: DataFrame, path: str, name: str = "id", url: str = "url", payload: str = "payload", fetched_at: str | None = None) -> None:
    """Write a response for each row of ``pages`` to the new folder ``path``, a file for each task.

    Of rows with equal payloads of ``LEAST_SHARED`` bytes or more, that with the largest ``name``
    keeps it (each, if its row is repeated); the others become revisits that refer to it.  A null
    payload is empty, a null name gives an empty one.  Without ``fetched_at`` the time of writing is used.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias("_name"),
        F.col(name).alias("_id"),
        F.coalesce(F.regexp_replace(url, r"[\x00-\x20]+", "%20"), F.lit("")).alias("_url"),
        F.date_format(F.coalesce(F.col(fetched_at) if fetched_at else F.lit(None), F.current_timestamp()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("_date"),
        content.alias("_content"),
        F.sha1(content).alias("digest"),
    )
    shared = rows.where(F.octet_length("_content") >= LEAST_SHARED).groupBy("digest").agg(F.count("*").alias("n"), F.max("_id").alias("kept")).where("n > 1")
    rows = join_groups(rows, with_pieces(stage(shared, "payloads")), "digest", "_name", how="left")
    revisit = F.coalesce(F.col("_id") != F.col("kept"), F.col("kept").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("_content"), F.lit(GAP))
    body = F.when(revisit, F.lit("")).otherwise(F.col("_content").cast("string"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": urn(F.col("_name")),
        "WARC-Date": F.col("_date"),
        "WARC-Target-URI": F.col("_url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": F.when(revisit, urn(F.col("kept").cast("string"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(body)).cast("string"),
    }
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))
    rows.select(F.concat(header, F.lit(GAP), http, body)).write.option("lineSep", GAP).text(path)


def urn(name: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(name), F.lit(">"))


def name_of(urn: Column) -> Column:
    """The name that a record of :func:`write` was given; null if it is empty."""
    return F.nullif(F.url_decode(F.regexp_extract(urn, "^<urn:record:(.*)>$", 1)), F.lit(""))


def field(header: str | Column, name: str) -> Column:
    """The first value of a header field, null if there is none."""
    return F.nullif(F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _scan(spark: SparkSession, path: str) -> DataFrame:
    found = spark.read.option("lineSep", BREAK).text(path)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def follow(at: np.ndarray, ahead: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each possible record of a stretch of ``size`` bytes: the last one its chain reaches, where that one's
    successor begins (-1: unknown), and whether the chain has a record that goes over several rows."""
    after = np.where(ahead < 0, -1, at + ahead)
    row = np.searchsorted(at, after)
    inside = (row < len(at)) & (at[np.minimum(row, len(at) - 1)] == after)
    jump = np.where(inside, row, np.arange(len(at)))
    broken = after > np.append(at[1:], size)
    while (jump[jump] != jump).any():
        broken |= broken[jump]
        jump = jump[jump]
    return at[jump], after[jump], broken | broken[jump]


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chains of each stretch, with places relative to its first row."""
    place, sizes, ahead = None, [], []

    def ended() -> Iterator[pa.RecordBatch]:
        if place:
            ends = np.cumsum(np.array(sizes, np.int64) + len(BREAK))
            at = np.concatenate([[0], ends[:-1]])
            last, after, broken = follow(at, np.array(ahead, np.int64), int(ends[-1]))
            n = len(at)
            columns = [[place[0]] * n, [place[1]] * n, [ends[-1]] * n, at, pa.array(after, mask=after < 0), last, broken]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in LINKS.split(", ")])

    for batch in batches:
        for file, block, size, step in zip(*(batch[c].to_pylist() for c in ("file", "block", "size", "ahead"))):
            if (file, block) != place:
                yield from ended()
                place, sizes, ahead = (file, block), [], []
            sizes.append(size)
            ahead.append(step)
    yield from ended()


def stretches(rows: DataFrame) -> DataFrame:
    """Where in each stretch of a file the first record begins (``entry``), and the record that goes on before it (``open`` to ``until``)."""
    header = F.substring_index("value", GAP, 1)
    length = field(header, "Content-Length").try_cast("bigint")
    real = (F.col("value").startswith("WARC/1.") | (F.col("value").rlike(r"^[0-9]+\r\n"))) & length.between(0, 1 << 40)
    ahead = F.when(real, F.octet_length(header) + length + AFTER).otherwise(-1)
    links = rows.select("file", "block", F.octet_length("value").cast("bigint").alias("size"), ahead.alias("ahead")).mapInArrow(_links, LINKS)
    links = stage(links, "warc-links")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = links.where("at = 0").select("file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    moved = lambda c: (F.col(c) + F.col("base")).alias(c)
    links = links.join(blocks, ["file", "block"]).select("file", "block", moved("at"), moved("next"), moved("last"), "broken")
    targets = links.select("file", F.col("next").alias("at")).union(links.where("at = 0").select("file", "at")).distinct()
    links = stage(links.join(targets, ["file", "at"]), "warc-links")
    reached, jumps = links.where("at = 0").select("file", "at"), links.select("file", "at", "next")
    while not jumps.isEmpty():
        reached = stage(reached.union(reached.join(jumps, ["file", "at"]).select("file", "next")).distinct(), "warc-reached")
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        jumps = stage(jumps.join(further, ["file", "next"]).select("file", "at", F.col("further").alias("next")), "warc-jumps")
    entries = links.join(reached, ["file", "at"]).select("file", "block", F.col("at").alias("entry"), "next", "last", "broken")
    latest = lambda c: F.last(c, ignorenulls=True).over(before)
    found = blocks.join(entries, ["file", "block"], "left").withColumns({"open": latest("last"), "until": latest("next")})
    return found.select("file", "block", "base", "entry", "open", "until", (F.coalesce("broken", F.lit(False)) | F.coalesce(F.col("until") > F.col("base"), F.lit(False))).alias("broken"))


def _cut(whole: bool):
    """Rows that are a whole record, or the rows of all other records."""
    length_of = re.compile(rb"(?i)\nContent-Length:[ \t]*([0-9]+)")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            out = []
            columns = (batch[c].to_pylist() for c in ("file", "block", "base", "entry", "open", "until"))
            for file, block, base, entry, first, until, value in zip(*columns, batch["value"]):
                if (file, block) != place:
                    place, at, begin, own, end = (file, block), base, entry, first, until or 0
                value = value.as_py()
                if at == begin and (head := value.find(GAP.encode())) >= 0 and (found := length_of.search(value, 0, head)):
                    length = int(found[1])
                    own, end = at, at + head + length + AFTER
                    begin, content = end, value[head + len(GAP) :]
                    if (len(content) >= length) == whole:
                        out.append((file, own, at, length, value[:head].decode("utf-8", "replace"), content[:length]))
                elif at < end and not whole:
                    out.append((file, own, at, None, None, BREAK.encode() + value))
                at += len(value) + len(BREAK)
            kinds = [pa.string(), *[pa.int64()] * 3, pa.string(), pa.binary()]
            names = [c.split()[0] for c in PARTS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

    return run


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives of a folder: ``file``, ``header`` as text and ``content``.

    The table of stretches is broadcast: it has a row of some 200 bytes for each
    ``spark.sql.files.maxPartitionBytes`` of archives, about 150 MB for 100 TB.
    """
    rows = _scan(spark, path)
    known = stage(stretches(rows), "warc-stretches")
    rows = rows.withColumn("value", F.col("value").cast("binary"))
    parts = lambda known, whole: rows.join(F.broadcast(known), ["file", "block"]).mapInArrow(_cut(whole), PARTS)
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("at", "content"))), lambda p: p["content"])
    joined = parts(known.where("broken"), False).groupBy("file", "first").agg(F.max("header").alias("header"), F.max("length").alias("length"), pieces.alias("pieces"))
    content = F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece))
    joined = joined.withColumn("content", content).where("octet_length(content) >= length")
    joined = joined.select("file", "header", F.expr("substring(content, 1, cast(length as int))").alias("content"))
    return parts(known, True).select("file", "header", "content").union(joined)


def captures(records: DataFrame) -> DataFrame:
    """Responses and revisits among ``records``, with the ``payload`` after their HTTP header (null for revisits).

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are those of the full payload, which a revisit only names.
    """
    kind = field("header", "WARC-Type")
    found = records.withColumn("record_type", kind).where("record_type in ('response', 'revisit')")
    head = F.substring_index(F.col("content").cast("string"), GAP, 1)
    payload = F.expr(f"substring(content, octet_length(_http) + {len(GAP) + 1})")
    found = found.withColumn("_http", head).withColumn("payload", F.when(F.col("record_type") == "response", payload))
    return found.select(
        name_of(field("header", "WARC-Record-ID")).alias("name"),
        field("header", "WARC-Target-URI").alias("url"),
        "record_type",
        name_of(field("header", "WARC-Refers-To")).alias("refers_to"),
        F.coalesce(F.octet_length("payload"), field("_http", "Content-Length").try_cast("bigint")).cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.regexp_extract(field("header", "WARC-Payload-Digest"), "^sha1:(.*)$", 1)).alias("payload_digest"),
        "payload",
    )
