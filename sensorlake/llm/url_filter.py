"""Judge each page capture by the block-list entries that were in force when it was fetched.

A list is a log of dated changes: an entry is added or removed at a time.  Changes of
an entry become intervals in which it holds, and a temporal join finds for each capture
the interval of its own time.  An entry is a domain, which covers its subdomains too, or
a domain with the beginning of a path.  Column expressions and joins only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of the captures' time span.  An interval is listed once for each slice it touches.
SLICES = 64
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)"


def entries_of(url: Column) -> Column:
    """All entries that would cover a URL: its domain and the domains above it, and each beginning of its path."""
    address = F.lower(F.trim(url))
    host = F.rtrim(F.regexp_extract(address, HOST, 1), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(F.trim(url), PATH.replace("[a-z]", "[A-Za-z]", 1).replace("[a-z0-9", "[A-Za-z0-9"), 1), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i)))
    return F.when(host != "", F.concat(domains, F.when(F.size(steps) > 0, paths).otherwise(F.array().cast("array<string>"))))


def intervals(changes: DataFrame) -> DataFrame:
    """``(entry, begins, ends)`` for each time an entry is listed, from ``(entry, changed_at, listed)``; an open end is null.

    Of several changes of an entry at one time, being listed wins.  An entry's changes are ordered within
    days, and days among each other, so that an entry that changes all the time does not fill one task.
    """
    known = changes.where("entry is not null and changed_at is not null")
    known = known.groupBy("entry", "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")).withColumn("day", F.to_date("changed_at"))
    days = known.groupBy("entry", "day").agg(F.min("changed_at").alias("opens"))
    days = days.withColumn("next_day", F.lead("opens").over(Window.partitionBy("entry").orderBy("day"))).drop("opens")
    same_day = F.lead("changed_at").over(Window.partitionBy("entry", "day").orderBy("changed_at"))
    known = known.withColumn("next_change", same_day).join(days, ["entry", "day"])
    return known.where("listed").select("entry", F.col("changed_at").alias("begins"), F.coalesce("next_change", "next_day").alias("ends"))


def judge(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """All columns of all captures with ``blocked``, and the longest ``entry`` in force with the time it ``begins`` and ``ends``.

    A capture without a URL, a host or a time is not blocked.  An entry holds from its begin to just before its end.
    """
    kept = captures.drop("blocked", "entry", "begins", "ends")
    seen = kept.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).where("_url is not null and _at is not null").distinct()
    first, last = seen.agg(F.min("_at"), F.max("_at")).first()
    if first is None:
        return kept.select("*", F.lit(False).alias("blocked"), *(F.lit(None).cast(t).alias(n) for n, t in (("entry", "string"), ("begins", "timestamp"), ("ends", "timestamp"))))
    width = max(1.0, (last - first).total_seconds() / SLICES)
    slice_of = lambda t: F.floor((t.cast("double") - F.lit(first).cast("double")) / width)
    held = intervals(changes).where((F.col("begins") <= F.lit(last)) & (F.col("ends").isNull() | (F.col("ends") > F.lit(first))))
    touched = F.sequence(slice_of(F.greatest("begins", F.lit(first))), slice_of(F.least(F.coalesce("ends", F.lit(last)), F.lit(last))))
    held = held.withColumn("slice", F.explode(touched))
    asked = seen.select("_url", "_at", slice_of(F.col("_at")).alias("slice"), F.explode(F.array_distinct(entries_of(F.col("_url")))).alias("entry"))
    hits = asked.join(held, ["entry", "slice"]).where("begins <= _at and (ends is null or _at < ends)")
    best = hits.groupBy("_url", "_at").agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "begins", "ends")).alias("_hit"))
    out = kept.join(best, (kept[url] == best["_url"]) & (kept[fetched_at] == best["_at"]), "left")
    return out.select(*(kept[c] for c in kept.columns), F.col("_hit").isNotNull().alias("blocked"), "_hit.entry", "_hit.begins", "_hit.ends")
