"""Ingest jobs over a tables folder: each run writes into a new warehouse folder under
the session's shared folder (``spark.checkpoint.dir``) and returns its outcome rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import catalog as cat
from sensorlake.operators import droid, ingest, reports
from sensorlake.operators.files import detect_format, named_format
from sensorlake.operators.topic_formats import topic_formats
from sensorlake.session import fresh_warehouse, new_run_id
from sensorlake.sources import warehouse as wh
from sensorlake.sources.tables import read_table

ALL_TABLES = [
    "recording_files",
    "droid_steps",
    "video_frames",
    "h5_clocks",
    "h5_arrays",
    "h5_events",
    "h5_audio",
    "h5_segments",
    "tfds_manifests",
    "rt1_episodes",
    "bag_messages",
    "stored_sequences",
]


def load_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in (names or ALL_TABLES)}


def new_run(spark: SparkSession, warehouse: str | None = None, stop_after_writes: int | None = None) -> ingest.Run:
    """A run with a fresh id writing to ``warehouse`` (default: a new folder under the shared folder)."""
    return ingest.Run(spark, warehouse or fresh_warehouse(spark), new_run_id(), stop_after_writes)


def ingest_droid_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole step-table ingest; one outcome row per discovered episode."""
    t = load_tables(spark, tables_dir, ["recording_files", "droid_steps", "video_frames", "stored_sequences"])
    out = ingest.ingest_step_tables(new_run(spark), t["droid_steps"], t["video_frames"], t["recording_files"], t["stored_sequences"])
    return out.select("sequence_name", "source_path", "episode_index", "status", "rows", "message_count", "topic_count")


def ingest_reassemble_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole HDF5-recording ingest; one outcome row per recording file."""
    t = load_tables(spark, tables_dir)
    out = ingest.ingest_recordings(
        new_run(spark), ingest.recording_file_table(t["recording_files"]), t, t["video_frames"], t["stored_sequences"]
    )
    return out.select(
        "sequence_name", "source_file", "status", "robot_messages", "event_windows", "audio_chunks", "segment_messages"
    )


def ingest_rt1_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole episode-shard ingest; one outcome row per available episode."""
    t = load_tables(spark, tables_dir, ["tfds_manifests", "recording_files", "rt1_episodes", "stored_sequences"])
    out = ingest.ingest_shards(new_run(spark), t["rt1_episodes"], t["tfds_manifests"], t["recording_files"], t["stored_sequences"])
    return out.select("sequence_name", "episode_index", "shard_path", "steps", "status", "message_count", "last_timestamp_ns")


def ingest_mml_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole bag ingest; one outcome row per bag file."""
    t = load_tables(spark, tables_dir, ["recording_files", "bag_messages", "stored_sequences"])
    out = ingest.ingest_bags(new_run(spark), t["bag_messages"], t["recording_files"], t["stored_sequences"])
    return out.select("sequence_name", "bag_path", "status", "topics_found", "messages")


def refresh_changed_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a store that holds the sequences of earlier runs up to date with the step tables; one row per sequence."""
    t = load_tables(spark, tables_dir, ["recording_files", "droid_steps", "video_frames", "stored_sequences"])
    run = new_run(spark)
    wh.import_entries(spark, run.warehouse, t["stored_sequences"].where(F.col("dataset_id") == droid.DATASET_ID), droid.DATASET_ID, "imported")
    out = ingest.refresh_step_tables(run, t["droid_steps"], t["video_frames"], t["recording_files"])
    return out.select("sequence_name", "source_path", "action", "message_count")


def verify_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bag sequence a run ingested, checked against the catalog after publication."""
    t = load_tables(spark, tables_dir, ["recording_files", "bag_messages", "stored_sequences"])
    run = new_run(spark)
    out = ingest.ingest_bags(run, t["bag_messages"], t["recording_files"], t["stored_sequences"])
    written = out.where((F.col("status") == "ingested") | (F.col("error") == ingest.NOT_LISTED))
    listed = wh.catalog(spark, run.warehouse).where(F.col("run_id") == run.run_id).select("sequence_name").distinct()
    listed = listed.withColumn("listed", F.lit(True))
    return written.join(listed, "sequence_name", "left").select(
        "sequence_name",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.when(F.col("listed").isNotNull(), F.lit("ingested")).otherwise(F.lit("failed")).alias("status"),
    )


def ingest_everything(spark: SparkSession, tables_dir: str, run: ingest.Run | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    formats = detect_format(t["recording_files"], t["bag_messages"])
    return ingest.ingest_all(run or new_run(spark), t, formats)


def ingest_all_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect every root's format, run its dataset job, and return the run's outcome rows."""
    return ingest_everything(spark, tables_dir).select("root", "dataset_id", "sequence_name", "status", "message_count")


def ingest_chosen_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every root as the dataset its folder is named after, whatever its files look like."""
    t = load_tables(spark, tables_dir)
    out = ingest.ingest_all(new_run(spark), t, named_format(t["recording_files"]))
    return out.select("root", "dataset_id", "sequence_name", "source_path", "episode_index", "status")


def ingest_sound_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the recordings without any bad record; one outcome row per recording file."""
    t = load_tables(spark, tables_dir)
    files = ingest.recording_file_table(t["recording_files"])
    return ingest.ingest_sound_recordings(new_run(spark), files, t, t["video_frames"], t["stored_sequences"])


def run_storage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage that a whole run's own output takes per dataset, against the source files it came from."""
    run = new_run(spark)
    outcomes = ingest_everything(spark, tables_dir, run)
    return reports.storage_report(outcomes, wh.catalog(spark, run.warehouse).where(F.col("run_id").startswith(run.run_id)))


def dataset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts, local bytes and status per root of a whole run."""
    return reports.dataset_report(ingest_everything(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row totalling a whole run."""
    return reports.run_report(reports.dataset_report(ingest_everything(spark, tables_dir)))


def merge_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored names together with the names a step-table run wrote, each once."""
    t = load_tables(spark, tables_dir, ["recording_files", "droid_steps", "video_frames", "stored_sequences"])
    out = ingest.ingest_step_tables(new_run(spark), t["droid_steps"], t["video_frames"], t["recording_files"], t["stored_sequences"])
    return cat.merge_catalog(t["stored_sequences"], out.where(F.col("status") == "ingested"))


def publish_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after a step-table run: only sequences whose messages were all written."""
    t = load_tables(spark, tables_dir, ["recording_files", "droid_steps", "video_frames", "stored_sequences"])
    run = new_run(spark)
    ingest.ingest_step_tables(run, t["droid_steps"], t["video_frames"], t["recording_files"], t["stored_sequences"])
    return wh.catalog(spark, run.warehouse).select("sequence_name", "dataset_id", "run_id", "metadata")


def write_found_recordings(spark: SparkSession, tables_dir: str) -> tuple[ingest.Run, DataFrame, dict[str, DataFrame]]:
    """Ingest every recording file found in the recording tables; the run, the files and the tables."""
    t = load_tables(spark, tables_dir, ["h5_clocks", "h5_arrays", "h5_events", "h5_audio", "h5_segments"])
    sources = (
        t["h5_clocks"].select("source_file")
        .unionByName(t["h5_arrays"].select("source_file"))
        .unionByName(t["h5_events"].select("source_file"))
        .unionByName(t["h5_audio"].select("source_file"))
        .unionByName(t["h5_segments"].select("source_file"))
        .distinct()
    )
    h5_files = sources.select(
        F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("root"),
        "source_file",
        F.lit(1).cast("long").alias("length"),
        F.concat(F.lit("reassemble_"), F.regexp_replace(F.regexp_extract("source_file", r"([^/]*)$", 1), r"\.[^.]*$", "")).alias(
            "sequence_name"
        ),
    )
    run = new_run(spark)
    empty = spark.createDataFrame([], "sequence_name string")
    ingest.ingest_recordings(run, h5_files, t, None, empty)
    return run, h5_files, t


def recording_topic_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a reader needs to interpret each recording topic; a run stores it as ``details`` of the topics table."""
    _, files, t = write_found_recordings(spark, tables_dir)
    return topic_formats(files, t["h5_audio"], t["h5_clocks"])


def write_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topics table of a run over every recording file found in the recording tables."""
    run, _, _ = write_found_recordings(spark, tables_dir)
    return wh.read_table(spark, run.warehouse, "topics", wh.TOPICS_SCHEMA).where(F.col("run_id") == run.run_id).select(
        "sequence_name", "topic", "ontology", "message_count"
    )
