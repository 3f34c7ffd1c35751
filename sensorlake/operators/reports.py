"""Run reports: outcome counts and sizes per dataset root, and one total per run.

Status of a root, first rule that applies: the run was stopped ->
``interrupted``; the root itself failed (no format, or its job raised) ->
``failed``; some sequences failed and some were ingested or skipped ->
``partial_failure``; only failures -> ``failed``; otherwise, an empty root
included -> ``success``.  A run is ``interrupted`` if it was stopped, else
``partial_failure`` if any root failed wholly or partly, else ``success``; a
run is never ``failed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.catalog import size_summary


def dataset_report(log: DataFrame, interrupted: bool = False) -> DataFrame:
    """One row per root from the per-sequence outcome rows of a run.

    ``log`` has ``root, dataset_id, sequence_name, status, local_bytes``; a row
    with a null ``sequence_name`` and status ``failed`` means the root itself
    failed.  Local bytes count every sequence, skipped and failed ones too.
    """
    is_seq = F.col("sequence_name").isNotNull()
    per_root = log.groupBy("root").agg(
        F.max("dataset_id").alias("dataset_id"),
        F.count(F.when(is_seq & (F.col("status") == "ingested"), F.lit(1))).alias("ingested"),
        F.count(F.when(is_seq & (F.col("status") == "skipped"), F.lit(1))).alias("skipped"),
        F.count(F.when(is_seq & (F.col("status") == "failed"), F.lit(1))).alias("failed"),
        F.coalesce(F.sum(F.when(is_seq, F.col("local_bytes"))), F.lit(0)).cast("long").alias("local_bytes"),
        F.bool_or(~is_seq & (F.col("status") == "failed")).alias("root_failed"),
    )
    status = (
        F.when(F.lit(interrupted), F.lit("interrupted"))
        .when(F.col("root_failed"), F.lit("failed"))
        .when((F.col("failed") > 0) & (F.col("ingested") + F.col("skipped") > 0), F.lit("partial_failure"))
        .when(F.col("failed") > 0, F.lit("failed"))
        .otherwise(F.lit("success"))
    )
    return per_root.select(
        "root",
        "dataset_id",
        F.col("ingested").cast("long"),
        F.col("skipped").cast("long"),
        F.col("failed").cast("long"),
        "local_bytes",
        status.alias("status"),
    )


def run_report(reports: DataFrame, interrupted: bool = False) -> DataFrame:
    """One row totalling the root reports of a run."""
    status = (
        F.when(F.lit(interrupted) | F.bool_or(F.col("status") == "interrupted"), F.lit("interrupted"))
        .when(F.bool_or(F.col("status").isin("failed", "partial_failure")), F.lit("partial_failure"))
        .otherwise(F.lit("success"))
    )
    return reports.agg(
        F.count(F.lit(1)).alias("datasets"),
        F.coalesce(F.sum("ingested"), F.lit(0)).cast("long").alias("ingested"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("long").alias("skipped"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
        F.coalesce(F.sum("local_bytes"), F.lit(0)).cast("long").alias("local_bytes"),
        status.alias("status"),
    )


def storage_report(outcomes: DataFrame, published: DataFrame) -> DataFrame:
    """Per dataset: the sequences a run ingested, the bytes of their sources and those of its own output.

    ``outcomes`` has a run's outcome rows and ``published`` its catalog rows.  Ratio and share saved are null if a size is 0.
    """
    local = outcomes.where("status = 'ingested'").groupBy("dataset_id").agg(F.count(F.lit(1)).alias("sequences"), F.sum("local_bytes").alias("local_bytes"))
    stored = published.groupBy("dataset_id").agg(F.sum("stored_bytes").alias("stored_bytes"))
    sizes = local.join(stored, "dataset_id", "left").withColumn("stored_bytes", F.coalesce("stored_bytes", F.lit(0)).cast("long"))
    ratio, saved = size_summary(F.col("local_bytes"), F.col("stored_bytes"))[2:]
    return sizes.select("dataset_id", "sequences", "local_bytes", "stored_bytes", ratio, saved)
