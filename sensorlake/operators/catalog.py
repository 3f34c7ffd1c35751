"""The sequence catalog: every discovered recording of every dataset, its local size,
and the decision whether to ingest it.

A sequence is the unit of skipping and of publication.  Its name is derived
from the file (and episode) it comes from, so two files with the same stem give
the same name; the first in (dataset, path, episode) order wins and the others
are skipped, as are names already stored by an earlier run.

All operators here work on tables with one row per recording (not per
message), which stay small even for the largest datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import file_name
from sensorlake.operators import droid, tfds
from sensorlake.operators.files import discover_files

CATALOG_COLUMNS = ["sequence_name", "dataset_id", "backend", "source_path", "episode_index", "metadata"]
MIB = 1048576.0


def base_metadata(dataset_id: str, backend: str, source_path: Column, **extra: str) -> Column:
    """``map<string,string>`` with the dataset, the ingestion backend, the file name and extra constants."""
    entries: list[Column] = [
        F.lit("dataset_id"),
        F.lit(dataset_id),
        F.lit("ingestion_backend"),
        F.lit(backend),
        F.lit("source_file"),
        file_name(source_path),
    ]
    for k, v in extra.items():
        entries += [F.lit(k), F.lit(v)]
    return F.create_map(*entries)


def file_sequences(files: DataFrame) -> DataFrame:
    """Catalog rows of the file-per-sequence datasets (one ``.h5`` or ``.bag`` file each)."""
    found = discover_files(files)
    backend = F.when(F.col("dataset_id") == "reassemble", F.lit("file")).otherwise(F.lit("rosbag"))
    meta = F.when(
        F.col("dataset_id") == "reassemble", base_metadata("reassemble", "file", F.col("path"))
    ).otherwise(base_metadata("mml", "rosbag", F.col("path")))
    return found.select(
        "sequence_name",
        "dataset_id",
        backend.alias("backend"),
        F.col("path").alias("source_path"),
        F.lit(None).cast("long").alias("episode_index"),
        meta.alias("metadata"),
    )


def step_table_sequences(steps: DataFrame) -> DataFrame:
    """Catalog rows of step-table episodes (several per data file)."""
    return droid.discover_episodes(steps).select(
        "sequence_name",
        F.lit(droid.DATASET_ID).alias("dataset_id"),
        F.lit("file").alias("backend"),
        "source_path",
        F.col("episode_index").cast("long").alias("episode_index"),
        base_metadata(droid.DATASET_ID, "file", F.col("source_path")).alias("metadata"),
    )


def shard_sequences(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Catalog rows of available episode-shard episodes; the source is the shard file."""
    eps = tfds.available_episodes(manifests, files)
    shards = tfds.shard_files(files).select("root", "shard", "shard_path").dropDuplicates(["root", "shard"])
    return eps.join(shards, ["root", "shard"], "left").select(
        tfds.episode_sequence_name(F.col("episode_index")).alias("sequence_name"),
        F.lit(tfds.DATASET_ID).alias("dataset_id"),
        F.lit("tfds").alias("backend"),
        F.col("shard_path").alias("source_path"),
        F.col("episode_index").cast("long").alias("episode_index"),
        base_metadata(
            tfds.DATASET_ID,
            "tfds",
            F.col("shard_path"),
            step_rate_hz=str(tfds.STEP_RATE_HZ),
            synthetic_step_timestamps="true",
        ).alias("metadata"),
    )


def sequence_catalog(files: DataFrame, steps: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every discovered sequence of every dataset; duplicate names are all listed."""
    return (
        file_sequences(files)
        .unionByName(step_table_sequences(steps))
        .unionByName(shard_sequences(manifests, files))
        .select(*CATALOG_COLUMNS)
    )


def source_bytes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Local bytes per sequence: its file's length split evenly over the sequences sharing the file.

    A file holding one recording gives its whole length; a step-table file is
    split over its episodes and a shard over its available episodes.  A file
    not in the listing counts 0.
    """
    sharing = catalog.where(F.col("source_path").isNotNull()).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_sharing")
    )
    sizes = files.select(F.col("path").alias("source_path"), "length").dropDuplicates(["source_path"])
    return (
        catalog.join(sharing, "source_path", "left")
        .join(sizes, "source_path", "left")
        .select(
            "sequence_name",
            "dataset_id",
            "source_path",
            "episode_index",
            F.coalesce(
                F.col("length") / F.greatest(F.coalesce("n_sharing", F.lit(1)), F.lit(1)), F.lit(0)
            ).cast("long").alias("local_bytes"),
        )
    )


def first_by_name(catalog: DataFrame) -> DataFrame:
    """The winning (first in dataset, path, episode order) row key of every name.

    ``min`` of a struct is a partial aggregate, so a name shared by many files
    is reduced map-side and never gathered into one task.
    """
    order = F.struct(
        F.coalesce("dataset_id", F.lit("")).alias("d"),
        F.coalesce("source_path", F.lit("")).alias("p"),
        F.coalesce("episode_index", F.lit(-1)).alias("e"),
    )
    return catalog.groupBy("sequence_name").agg(F.min(order).alias("first"))


def skip_decisions(catalog: DataFrame, existing_names: DataFrame) -> DataFrame:
    """``decision`` per catalog row: ``skip_stored``, ``skip_duplicate`` or ``ingest``.

    ``existing_names`` has one column, ``sequence_name`` (stored earlier, or
    written earlier in the same run).  Matching is exact and case-sensitive.
    """
    stored = existing_names.select("sequence_name").distinct().withColumn("_stored", F.lit(True))
    order = F.struct(
        F.coalesce("dataset_id", F.lit("")).alias("d"),
        F.coalesce("source_path", F.lit("")).alias("p"),
        F.coalesce("episode_index", F.lit(-1)).alias("e"),
    )
    decision = (
        F.when(F.col("_stored").isNotNull(), F.lit("skip_stored"))
        .when(order != F.col("first"), F.lit("skip_duplicate"))
        .otherwise(F.lit("ingest"))
    )
    return (
        catalog.join(first_by_name(catalog), "sequence_name")
        .join(stored, "sequence_name", "left")
        .withColumn("decision", decision)
        .drop("first", "_stored")
    )


def merge_catalog(stored: DataFrame, written_names: DataFrame) -> DataFrame:
    """Stored names plus newly written names, each once; ``origin`` tells which."""
    old = stored.select("sequence_name").distinct().withColumn("origin", F.lit("stored"))
    new = written_names.select("sequence_name").distinct().join(old, "sequence_name", "left_anti").withColumn(
        "origin", F.lit("new")
    )
    return old.unionByName(new)


def null_strict_sum(c: str) -> Column:
    """Sum that is null as soon as one input is null (an unknown part makes the total unknown)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).cast("long")


def stored_bytes(stored: DataFrame) -> DataFrame:
    """Sequences and stored bytes per dataset; bytes are unknown if any sequence's are."""
    return stored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("sequences"), null_strict_sum("stored_bytes").alias("stored_bytes")
    )


def size_summary(local: Column, stored: Column) -> list[Column]:
    """Sizes in MiB, compression ratio and percent saved; null when a size is unknown or not positive."""
    ok = local.isNotNull() & stored.isNotNull() & (local > 0) & (stored > 0)
    return [
        (local / F.lit(MIB)).alias("local_mib"),
        (stored / F.lit(MIB)).alias("stored_mib"),
        F.when(ok, local / stored).alias("ratio"),
        F.when(ok, F.greatest(F.lit(0.0), (F.lit(1.0) - stored / local) * 100.0)).alias("saved_pct"),
    ]


def compression_stats(stored: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per stored dataset: local size of its stored sequences that still exist against their stored size.

    ``sizes`` is :func:`source_bytes` output; a name listed twice counts the
    bytes of its winning (first) row only.
    """
    winners = first_by_name(sizes.select("sequence_name", "dataset_id", "source_path", "episode_index"))
    order = F.struct(
        F.coalesce("dataset_id", F.lit("")).alias("d"),
        F.coalesce("source_path", F.lit("")).alias("p"),
        F.coalesce("episode_index", F.lit(-1)).alias("e"),
    )
    local = (
        sizes.join(winners, "sequence_name")
        .where(order == F.col("first"))
        .select("sequence_name", F.col("local_bytes"), F.lit(True).alias("exists"))
    )
    joined = stored.select("dataset_id", "sequence_name", "stored_bytes").join(local, "sequence_name", "left")
    present = F.col("exists").isNotNull()
    agg = joined.groupBy("dataset_id").agg(
        F.sum(F.when(present, F.col("local_bytes"))).alias("local"),
        F.when(
            F.count(F.when(present, F.col("stored_bytes"))) == F.count(F.when(present, F.lit(1))),
            F.sum(F.when(present, F.col("stored_bytes"))),
        ).alias("stored"),
        F.count(F.when(present, F.lit(1))).alias("n_present"),
    )
    stored_sum = F.when(F.col("n_present") > 0, F.col("stored"))
    return agg.select("dataset_id", *size_summary(F.col("local").cast("double"), stored_sum.cast("double")))
