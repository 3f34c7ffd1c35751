"""Incremental ingest: the recording listing read as a stream, each micro-batch ingesting
only the sequences of newly listed files that are not stored yet.

Each micro-batch is one ingest run whose id is derived from the stream's id and
the batch id.  A retried batch re-runs with the same id: its writes replace its
own partitions and its skip decisions ignore its own catalog rows, so it ends
in the same state as a first attempt.  The stream's checkpoint records which
listing files were consumed, so a restart neither repeats nor loses batches;
a file delivered again is harmless because its sequences are then already
published and are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import droid, ingest
from sensorlake.sources import warehouse as wh
from sensorlake.sources.tables import stream_path


def ingest_new_step_files(
    spark: SparkSession,
    listing_path: str,
    steps: DataFrame,
    frames: DataFrame,
    stored: DataFrame,
    warehouse: str,
    stream_id: str = "incremental",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream over ``listing_path`` (Parquet listing files) until it has consumed all of them.

    Listing rows are ``recording_files`` rows.  Step rows and video frames are
    read from ``steps`` and ``frames``, restricted to the newly listed files.  The
    first and last of their paths are pushed down into the scan of ``steps``, which
    passes over the row groups of all files before and after them.

    Each batch looks through steps and frames again, so it takes all listing files that have arrived;
    ``max_files_per_trigger`` makes batches smaller.
    """
    schema = spark.read.parquet(listing_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.parquet(stream_path(listing_path))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = batch.where(F.col("path").endswith(".parquet") & droid.is_data_file(F.col("path")))
        paths = new_files.select(F.col("path").alias("source_path")).distinct()
        first, last = new_files.agg(F.min("path"), F.max("path")).first()
        if first is None:
            return  # no step file has arrived
        batch_steps = steps.where(F.col("source_path").between(first, last)).join(paths, "source_path", "left_semi")
        run = ingest.Run(spark, warehouse, f"{stream_id}-b{batch_id:06d}")
        ingest.ingest_step_tables(run, batch_steps, frames, batch, stored)

    query = (
        listing.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", wh.table_path(warehouse, "_streams", stream_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def catalog_with_origin(spark: SparkSession, warehouse: str, stored: DataFrame) -> DataFrame:
    """Stored names and names published by the stream, each once, with their origin."""
    old = stored.select("sequence_name", "dataset_id").dropDuplicates(["sequence_name"]).withColumn("origin", F.lit("stored"))
    new = (
        wh.catalog(spark, warehouse)
        .select("sequence_name", "dataset_id")
        .dropDuplicates(["sequence_name"])
        .join(old, "sequence_name", "left_anti")
        .withColumn("origin", F.lit("new"))
    )
    return old.unionByName(new)
