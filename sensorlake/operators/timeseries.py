"""Time joins over multi-rate streams, keyed by recording.

Spark has no as-of or interval join.  Both are built here from equi-joins on
``(recording, time bucket)`` plus windows that never span more than one bucket,
so a long or dense recording is split into many small tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that partition a recording's time line (1 s).
DEFAULT_BUCKET_NS = 1_000_000_000


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_order: str,
    right_cols: Sequence[str],
    bucket_ns: int = DEFAULT_BUCKET_NS,
) -> DataFrame:
    """Each left row with the latest right row of the same ``by`` key at or before it.

    Among right rows at the same time the one with the highest ``right_order``
    wins.  Left rows without a match get nulls.  The result has all left
    columns followed by ``right_cols``; names must not clash.

    Plan: both sides are cut into time buckets.  Inside a bucket a window
    carries the last right row forward; the last right row of all earlier
    buckets comes from a small per-bucket table with a running max.  Left rows
    travel through the window as one struct, so no row id or self-join is needed.
    """
    by = list(by)
    carried = [right_ts, right_order] + [c for c in right_cols if c not in (right_ts, right_order)]
    rkey = F.struct(*[F.col(c).alias(c) for c in carried])
    rrows = right.where(F.col(right_ts).isNotNull()).select(
        *by, F.floor(F.col(right_ts) / bucket_ns).alias("_asof_bucket"), rkey.alias("_asof_r")
    )
    rtype = rrows.schema["_asof_r"].dataType
    lrows = left.select(
        *by,
        F.floor(F.col(left_ts) / bucket_ns).alias("_asof_bucket"),
        F.col(left_ts).alias("_asof_t"),
        F.lit(1).alias("_asof_side"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_asof_l"),
        F.lit(None).cast(rtype).alias("_asof_r"),
    )
    ltype = lrows.schema["_asof_l"].dataType
    # Best right row per bucket, then the best one of all strictly earlier buckets.
    per_bucket = rrows.groupBy(*by, "_asof_bucket").agg(F.max("_asof_r").alias("_asof_best"))
    lbuckets = lrows.select(*by, "_asof_bucket").distinct().withColumn("_asof_best", F.lit(None).cast(rtype))
    earlier = Window.partitionBy(*by).orderBy("_asof_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        per_bucket.unionByName(lbuckets)
        .groupBy(*by, "_asof_bucket")
        .agg(F.max("_asof_best").alias("_asof_best"))
        .select(*by, "_asof_bucket", F.max("_asof_best").over(earlier).alias("_asof_carry"))
    )
    # Within a bucket: rights sort before lefts at equal time.
    r_side = rrows.select(
        *by,
        "_asof_bucket",
        F.col(f"_asof_r.{right_ts}").alias("_asof_t"),
        F.lit(0).alias("_asof_side"),
        F.lit(None).cast(ltype).alias("_asof_l"),
        "_asof_r",
    )
    w = (
        Window.partitionBy(*by, "_asof_bucket")
        .orderBy("_asof_t", "_asof_side", F.col(f"_asof_r.{right_order}"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inside = (
        lrows.unionByName(r_side)
        .withColumn("_asof_in", F.last("_asof_r", ignorenulls=True).over(w))
        .where(F.col("_asof_side") == 1)
        .select(*by, "_asof_bucket", "_asof_l", "_asof_in")
    )
    joined = inside.join(carry, by + ["_asof_bucket"], "left").withColumn(
        "_asof_m", F.coalesce("_asof_in", "_asof_carry")
    )
    return joined.select(
        *[F.col(f"_asof_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_asof_m.{c}").alias(c) for c in carried if c in right_cols],
    )


def interval_lookup(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    point_key: Sequence[str],
    ts: str,
    start: str,
    end: str,
    pick: str,
    interval_cols: Sequence[str],
    bucket_ns: int = DEFAULT_BUCKET_NS,
) -> DataFrame:
    """Each point with the interval ``start <= ts < end`` of the same key that has the lowest ``pick``.

    ``point_key`` identifies a point.  Intervals are exploded into the time
    buckets they cover and equi-joined on ``(key, bucket)``; points outside
    every interval keep null interval columns.
    """
    by = list(by)
    point_key = list(point_key)
    ivs = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))).select(
        *by,
        F.explode(F.sequence(F.floor(F.col(start) / bucket_ns), F.floor((F.col(end) - 1) / bucket_ns))).alias("_iv_bucket"),
        F.struct(
            F.col(pick).alias("_pick"), F.col(start).alias("_start"), F.col(end).alias("_end"), *[F.col(c) for c in interval_cols]
        ).alias("_iv"),
    )
    keys = list(dict.fromkeys(by + point_key))
    hits = (
        points.where(F.col(ts).isNotNull())
        .select(*keys, F.col(ts).alias("_t"), F.floor(F.col(ts) / bucket_ns).alias("_iv_bucket"))
        .join(ivs, by + ["_iv_bucket"])
        .where((F.col("_iv._start") <= F.col("_t")) & (F.col("_t") < F.col("_iv._end")))
        .groupBy(*keys)
        .agg(F.min("_iv").alias("_iv"))
    )
    return points.join(hits, keys, "left").select(*points.columns, *[F.col(f"_iv.{c}").alias(c) for c in interval_cols])
