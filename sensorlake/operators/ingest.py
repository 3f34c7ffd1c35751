"""Whole ingest jobs: discover sequences, skip stored ones, normalize every topic,
write the typed message tables, publish the catalog and log each outcome.

One job handles all sequences of one dataset format at once.  The Spark driver
loops over message types (a handful of writes), never over sequences.  Order
of effects in every job:

1. decide per discovered sequence: ingest, skip (stored, or a name already
   written earlier) or fail;
2. write the messages of the ingested sequences, one table per type;
3. count what was written (read back from the written tables) and write the
   ``topics`` and ``rejects`` rows;
4. append the catalog rows of the ingested sequences and publish them with one mark;
5. append the ``ingest_log`` rows.

A run can finish its sequences in batches (:meth:`Run.next_batch`): what is
published stays if its process dies later.  Each job marks its start and end, so
a run that died is known by a start without an end.

A job may be told to stop after a number of message writes
(``stop_after_writes``), as if its process had been killed: no end is marked, the
sequences of its batch are never published, so readers do not see them, and a
later run with a new run id writes them again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import file_name, parent_dir
from sensorlake.functions.time import step_clock_ns
from sensorlake.operators import catalog as cat
from sensorlake.operators import droid, mml, tfds
from sensorlake.operators import reassemble as rs
from sensorlake.operators.files import discover_files, with_rel_path
from sensorlake.operators.topic_formats import as_details, topic_formats
from sensorlake.sources import step_files
from sensorlake.sources import warehouse as wh

# Error of a sequence that was written but is missing from the catalog afterwards.
NOT_LISTED = "not listed after publication"
# Message-type tables written at the same time by one job.
MAX_CONCURRENT_WRITES = 4


class IngestStopped(RuntimeError):
    """Raised when a job was told to stop part way."""


@dataclass
class Run:
    """One ingest run: where it writes, its id, and an optional stop point.

    ``only`` (``source_path, episode_index``) limits a batch to some sequences.  With ``replaces`` they are written even if
    their names are stored, and take the place of the stored ones when they are published.
    ``retry_of`` names a failed run whose work is done anew.
    """

    spark: SparkSession
    warehouse: str
    run_id: str
    stop_after_writes: int | None = None
    writes: int = 0
    batch: int = 0
    only: DataFrame | None = None
    replaces: bool = False
    retry_of: str | None = None
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def key(self) -> str:
        """Names the staging tables of one batch."""
        return f"{self.run_id}-{self.batch}"

    def next_batch(self, only: DataFrame, **changes) -> Run:
        """The same run at work on further sequences."""
        return replace(self, batch=self.batch + 1, only=only, writes=0, **changes)

    def within(self, rows: DataFrame, source_path: str = "source_path", episode_index: str | None = "episode_index") -> DataFrame:
        """Those rows whose sequence belongs to this batch."""
        if self.only is None:
            return rows
        own = self.only.select(F.col("source_path").alias("_path"), F.col("episode_index").alias("_episode")).distinct()
        same = F.col(source_path) == F.col("_path")
        return rows.join(own, same & F.col(episode_index).eqNullSafe(F.col("_episode")) if episode_index else same, "left_semi")

    def mark(self, event: str, dataset_id: str, error: str | None = None) -> None:
        wh.mark(self.spark, self.warehouse, event, dataset_id, self.run_id, self.batch, error)

    def write_messages(self, ontology: str, messages: DataFrame, dataset_id: str) -> None:
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise IngestStopped(f"run {self.run_id} stopped after {self.writes} message writes")
        wh.write_messages(self.warehouse, ontology, messages, dataset_id, self.run_id, self.batch)
        self.writes += 1

    def write_all(self, writes: list[tuple[str, DataFrame]], dataset_id: str) -> None:
        """Write every message type of a dataset; the writes are independent Spark jobs.

        They are submitted together from a small thread pool, so Spark runs
        their tasks side by side (the types of a sequence are written in
        parallel, not one after another).  With a stop point they run in order,
        so the stop falls at a well-defined write.
        """
        if self.stop_after_writes is not None or len(writes) < 2:
            for onto, msgs in writes:
                self.write_messages(onto, msgs, dataset_id)
            return
        with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_WRITES, len(writes))) as pool:
            done = [pool.submit(wh.write_messages, self.warehouse, onto, msgs, dataset_id, self.run_id, self.batch) for onto, msgs in writes]
            for f in done:
                f.result()
        self.writes += len(writes)

    def before_publish(self) -> None:
        """The last stop point: every message is written, no catalog row is."""
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise IngestStopped(f"run {self.run_id} stopped before publishing, after {self.writes} message writes")


def journaled(dataset_id: str) -> Callable:
    """Mark the start and end of an ingest job; a job that is stopped leaves no end, as a killed process would."""

    def wrap(job: Callable) -> Callable:
        @functools.wraps(job)
        def marked(run: Run, *args) -> DataFrame:
            run.mark("start", dataset_id)
            try:
                result = job(run, *args)
            except IngestStopped:
                raise
            except Exception as error:
                run.mark("end", dataset_id, f"{type(error).__name__}: {error}")
                raise
            run.mark("end", dataset_id)
            return result

        return marked

    return wrap


def existing_names(run: Run, stored: DataFrame) -> DataFrame:
    """Names stored by earlier runs plus names already published in this warehouse; none if the run replaces them.

    The batch's own catalog rows are left out, so re-running it (a retried
    micro-batch) decides exactly as the first attempt did.
    """
    if run.replaces:
        return stored.select("sequence_name").limit(0)
    own = F.col("run_id").isin(run.run_id, run.retry_of or run.run_id) & (F.col("batch") == run.batch)
    published = wh.catalog(run.spark, run.warehouse).where(~own)
    return stored.select("sequence_name").unionByName(published.select("sequence_name"))


def _publish(
    run: Run,
    dataset_id: str,
    catalog_rows: DataFrame,
    declared: DataFrame,
    ontologies: list[str],
    rejects: DataFrame | None,
) -> DataFrame:
    """Steps 3 and 4: topics and rejects rows, then the catalog rows of ingested sequences.

    ``declared`` has ``sequence_name, topic, ontology, expected_count`` and an
    optional ``missing_paths`` and ``details``; returns written counts per (sequence, topic).
    """
    run.before_publish()
    counts = wh.written_counts(run.spark, run.warehouse, ontologies, dataset_id, run.run_id, run.batch)
    if "missing_paths" not in declared.columns:
        declared = declared.withColumn("missing_paths", F.lit(None).cast("array<string>"))
    if "details" not in declared.columns:
        declared = declared.withColumn("details", F.lit(None).cast("map<string,string>"))
    own = (F.col("dataset_id") == dataset_id) & (F.col("run_id") == run.run_id) & (F.col("batch") == run.batch)
    topics = declared.join(counts, ["sequence_name", "topic"], "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("message_count", "stored_bytes")}
    )
    if rejects is not None:  # written first and counted in the table, so that they are found once
        wh.write_table(run.warehouse, "rejects", rejects, wh.REJECTS_SCHEMA, dataset_id, run.run_id, run.batch)
        written = wh.read_table(run.spark, run.warehouse, "rejects", wh.REJECTS_SCHEMA).where(own)
        rejected = written.groupBy("sequence_name", "topic").agg(F.count(F.lit(1)).alias("n_rejected"))
        topics = topics.join(rejected, ["sequence_name", "topic"], "left")
    else:
        topics = topics.withColumn("n_rejected", F.lit(None).cast("long"))
    status = (
        F.when(F.size(F.coalesce("missing_paths", F.array())) > 0, F.lit("missing_source"))
        .when(F.col("n_rejected") > 0, F.lit("write_error"))
        .when(F.col("message_count") == 0, F.lit("empty"))
        .otherwise(F.lit("complete"))
    )
    topics = topics.withColumn("status", status)
    wh.write_table(run.warehouse, "topics", topics, wh.TOPICS_SCHEMA, dataset_id, run.run_id, run.batch)
    written = wh.read_table(run.spark, run.warehouse, "topics", wh.TOPICS_SCHEMA).where(own)
    sizes = written.groupBy("sequence_name").agg(F.sum("stored_bytes").alias("stored_bytes"))
    catalog_rows = catalog_rows.join(sizes, "sequence_name", "left").withColumn("stored_at", F.lit(run.started_at))
    wh.write_table(run.warehouse, "sequences", catalog_rows, wh.SEQUENCES_SCHEMA, dataset_id, run.run_id, run.batch)
    run.mark("publish", dataset_id)
    return written


def _logged(run: Run, dataset_id: str) -> DataFrame:
    """The log rows of one batch of a dataset."""
    return wh.read_table(run.spark, run.warehouse, "ingest_log", wh.LOG_SCHEMA).where(
        (F.col("dataset_id") == dataset_id) & (F.col("run_id") == run.run_id) & (F.col("batch") == run.batch)
    )


def _log(run: Run, dataset_id: str, rows: DataFrame) -> DataFrame:
    wh.write_table(run.warehouse, "ingest_log", rows, wh.LOG_SCHEMA, dataset_id, run.run_id, run.batch)
    return _logged(run, dataset_id)


# ---------------------------------------------------------------------------
# Step tables
# ---------------------------------------------------------------------------


def step_catalog_rows(episodes: DataFrame) -> DataFrame:
    return episodes.withColumns(
        {"dataset_id": F.lit(droid.DATASET_ID), "backend": F.lit("file"), "episode_index": F.col("episode_index").cast("long")}
    )


def decide_step_tables(run: Run, episodes: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``decision`` about every discovered step-table episode of the batch, with its step ``rows``."""
    decided = run.within(cat.skip_decisions(step_catalog_rows(episodes), existing_names(run, stored)))
    return wh.checkpoint_table(run.spark, decided, run.warehouse, f"droid_decisions/{run.key}")


@journaled(droid.DATASET_ID)
def ingest_step_tables(
    run: Run, steps: DataFrame, frames: DataFrame, files: DataFrame, stored: DataFrame, missing: DataFrame | None = None
) -> DataFrame:
    """Ingest every step-table episode; one result row per discovered episode.

    ``missing`` (``source_path, topic, missing_paths``) lists topics without a source column in their file; they stay empty.

    Result: ``sequence_name, source_path, episode_index, status, rows,
    message_count, topic_count``.
    """
    spark = run.spark
    heads = wh.checkpoint_table(spark, droid.episode_heads(steps), run.warehouse, f"droid_heads/{run.key}")
    episodes = droid.discover_episodes(heads, F.sum("rows"))
    decided = decide_step_tables(run, episodes, stored)
    meta = droid.episode_metadata(heads)
    chosen = decided.where(F.col("decision") == "ingest").select("source_path", "episode_index")
    steps_in = steps.join(chosen, droid.SEQUENCE_KEYS, "left_semi")
    described = [*droid.METADATA_COLUMNS, "is_episode_successful", "index"]  # no message holds these
    staged = wh.checkpoint_table(spark, droid.staged_steps(steps_in.drop(*described)), run.warehouse, f"droid_staged/{run.key}")

    scalars = droid.scalar_as_typed(droid.scalar_messages(staged))
    writes = [
        ("RobotJoint", droid.joint_state_messages(staged)),
        ("Pose", droid.pose_messages(staged)),
        ("Velocity", droid.velocity_messages(staged)),
        ("EndEffector", droid.end_effector_messages(staged)),
        ("Boolean", scalars["Boolean"]),
        ("Floating64", scalars["Floating64"]),
        ("Integer64", scalars["Integer64"]),
        ("CompressedImage", droid.camera_messages(droid.align_episode_frames(heads, frames, staged))),
    ]
    if missing is not None:
        missing = decided.where(F.col("decision") == "ingest").join(missing, "source_path").select("sequence_name", "topic", "missing_paths")
        writes = [(o, messages.join(missing, ["sequence_name", "topic"], "left_anti")) for o, messages in writes]
    run.write_all(writes, droid.DATASET_ID)

    ingested = decided.where(F.col("decision") == "ingest")
    topic_rows = F.array(
        *[F.struct(F.lit(t).alias("topic"), F.lit(o).alias("ontology")) for t, o in droid.TOPIC_ONTOLOGY.items()]
    )
    declared = ingested.select("sequence_name", "rows", F.inline(topic_rows)).withColumn(
        "expected_count", F.when(F.col("ontology") != "CompressedImage", F.col("rows"))
    )
    if missing is not None:
        declared = declared.join(missing, ["sequence_name", "topic"], "left").withColumn(
            "expected_count", F.when(F.col("missing_paths").isNull(), F.col("expected_count")).otherwise(0)
        )
    published = ingested.join(meta.select("source_path", "episode_index", *droid.METADATA_COLUMNS, "is_episode_successful"), droid.SEQUENCE_KEYS, "left")
    details = F.map_concat(
        F.create_map(F.lit("episode_index"), F.col("episode_index").cast("string")),
        F.map_filter(
            F.create_map(
                *[x for c in droid.METADATA_COLUMNS for x in (F.lit(c), F.col(c))],
                F.lit("is_episode_successful"),
                F.col("is_episode_successful").cast("string"),
            ),
            lambda k, v: v.isNotNull(),
        ),
    )
    catalog_out = published.select(
        "sequence_name",
        "backend",
        "source_path",
        "episode_index",
        cat.base_metadata(droid.DATASET_ID, "file", F.col("source_path")).alias("metadata"),
        details.alias("details"),
    )
    topics = _publish(run, droid.DATASET_ID, catalog_out, declared, [o for o, _ in writes], droid.quarantined_rows(steps if run.only is None else steps_in))

    per_seq = topics.groupBy("sequence_name").agg(
        F.sum("message_count").alias("message_count"), F.count(F.lit(1)).cast("int").alias("topic_count")
    )
    sizes = cat.source_bytes(step_catalog_rows(episodes), files).select("source_path", "episode_index", "local_bytes")
    roots = files.select(F.col("path").alias("source_path"), "root").dropDuplicates(["source_path"])
    result = (
        decided.join(per_seq, "sequence_name", "left")
        .join(sizes, droid.SEQUENCE_KEYS, "left")
        .join(roots, "source_path", "left")
        .select(
            F.coalesce("root", parent_dir(F.col("source_path"), 3)).alias("root"),
            "sequence_name",
            "source_path",
            "episode_index",
            F.when(F.col("decision") == "ingest", F.lit("ingested")).otherwise(F.lit("skipped")).alias("status"),
            "rows",
            F.when(F.col("decision") == "ingest", F.coalesce("message_count", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("message_count"),
            F.when(F.col("decision") == "ingest", F.coalesce("topic_count", F.lit(0))).otherwise(F.lit(0)).cast("int").alias("topic_count"),
            F.coalesce("local_bytes", F.lit(0)).alias("local_bytes"),
            F.when(F.col("decision") == "skip_duplicate", F.lit("duplicate name")).alias("error"),
        )
    )
    logged = _log(run, droid.DATASET_ID, result)
    return logged.join(
        result.select("source_path", "episode_index", "rows", "topic_count"), droid.SEQUENCE_KEYS
    )


def ingest_step_files(run: Run, folder: str) -> DataFrame:
    """Ingest the episodes of all step files below a folder; unreadable files are logged as failed.

    Files may lack columns: a topic whose column is missing stays empty.  Result, a row for each file:
    ``source_path, status`` (``read`` or ``unreadable``), its ``episodes``, those ``ingested`` and their ``messages``.
    """
    spark = run.spark
    files = wh.checkpoint_table(spark, step_files.list_step_files(spark, folder), run.warehouse, f"step_files/{run.key}")
    files = files.withColumns({"source_path": step_files.plain_path(F.col("path")), "root": F.lit(folder)})
    files = files.where(droid.is_data_file(step_files.path_below(folder)))
    topics = F.array(*(F.struct(F.lit(t).alias("topic"), F.lit(c).alias("column")) for t, c in droid.SOURCE_COLUMN.items()))
    own = F.transform("columns", lambda c: F.replace(c, F.lit("."), F.lit("_")))
    missing = files.where("error is null").select("source_path", own.alias("own"), F.inline(topics)).where(~F.array_contains("own", F.col("column")))
    missing = missing.select("source_path", "topic", F.array("column").alias("missing_paths"))
    frames = spark.createDataFrame([], "video_path string, frame_idx bigint, frame_time double, image binary")
    listing = files.select("root", F.col("source_path").alias("path"), "length", "modified")
    steps = step_files.read_step_files(spark, files)
    found = ingest_step_tables(run, steps, frames, listing, spark.createDataFrame([], "sequence_name string"), missing)

    unreadable = files.where("error is not null").select(
        "root",
        "source_path",
        F.lit(None).cast("long").alias("episode_index"),
        F.lit(None).cast("string").alias("sequence_name"),
        F.lit("failed").alias("status"),
        F.col("length").alias("local_bytes"),
        F.lit(0).alias("message_count"),
        "error",
    )
    _log(replace(run, batch=run.batch + 1), droid.DATASET_ID, unreadable)
    counts = found.groupBy("source_path").agg(
        F.count("*").alias("episodes"), F.count_if(F.col("status") == "ingested").alias("ingested"), F.sum("message_count").alias("messages")
    )
    status = F.when(F.col("error").isNull(), "read").otherwise("unreadable").alias("status")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return files.join(counts, "source_path", "left").select("source_path", status, none("episodes"), none("ingested"), none("messages"))


# ---------------------------------------------------------------------------
# HDF5 recordings
# ---------------------------------------------------------------------------


def recording_file_table(files: DataFrame) -> DataFrame:
    """``.h5`` files directly under a root: ``root, source_file, length, sequence_name``."""
    return (
        discover_files(files)
        .where(F.col("dataset_id") == rs.DATASET_ID)
        .select("root", F.col("path").alias("source_file"), "length", "sequence_name")
        .dropDuplicates(["source_file"])
    )


def recorded_sources(run: Run, tables: dict[str, DataFrame]) -> DataFrame:
    """The sources of every recording file, a few small rows each, written once for all that ask what a file holds."""
    names = ("h5_clocks", "h5_arrays", "h5_events", "h5_audio", "h5_segments")
    return wh.checkpoint_table(run.spark, rs.available_sources(*(tables[n] for n in names)), run.warehouse, f"h5_sources/{run.key}")


def decide_recordings(run: Run, h5_files: DataFrame, available: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``decision`` about every recording file of the batch; null for one that has ``failed``, being empty or without ``available`` sources."""
    with_rows = available.select("source_file").distinct().withColumn("has_rows", F.lit(True))
    catalog_rows = h5_files.join(with_rows, "source_file", "left").select(
        "sequence_name",
        F.lit(rs.DATASET_ID).alias("dataset_id"),
        F.lit("file").alias("backend"),
        F.col("source_file").alias("source_path"),
        F.lit(None).cast("long").alias("episode_index"),
        ((F.col("length") == 0) | F.col("has_rows").isNull()).alias("failed"),
    )
    decided = cat.skip_decisions(catalog_rows.where("not failed"), existing_names(run, stored))
    decided = run.within(decided.unionByName(catalog_rows.where("failed"), allowMissingColumns=True), episode_index=None)
    return wh.checkpoint_table(run.spark, decided, run.warehouse, f"h5_decisions/{run.key}")


@journaled(rs.DATASET_ID)
def ingest_recordings(
    run: Run,
    h5_files: DataFrame,
    tables: dict[str, DataFrame],
    frames: DataFrame | None,
    stored: DataFrame,
) -> DataFrame:
    """Ingest HDF5 recordings; one result row per file of ``h5_files``.

    ``h5_files`` has ``root, source_file, length, sequence_name``; ``tables``
    holds ``h5_clocks, h5_arrays, h5_events, h5_audio, h5_segments``.  A file
    of length 0 or without any row in those tables fails.  Result:
    ``root, sequence_name, source_file, status, robot_messages,
    event_windows, audio_chunks, segment_messages, message_count``.
    """
    spark = run.spark
    clocks, arrays, events, audio, segments = (
        tables[k] for k in ("h5_clocks", "h5_arrays", "h5_events", "h5_audio", "h5_segments")
    )
    spans = wh.checkpoint_table(spark, rs.clock_spans(clocks), run.warehouse, f"h5_clock_spans/{run.key}")
    bounds = wh.checkpoint_table(spark, rs.event_bounds(events), run.warehouse, f"h5_event_bounds/{run.key}")
    available = recorded_sources(run, tables | {"h5_clocks": spans, "h5_events": bounds})  # what has a span or bounds is there
    decided = decide_recordings(run, h5_files, available, stored)
    chosen = decided.where(F.col("decision") == "ingest").select(F.col("source_path").alias("source_file"))

    def only(df: DataFrame) -> DataFrame:
        return df.join(chosen, "source_file", "left_semi")

    c, a, spans, bounds = (only(df) for df in (clocks, arrays, spans, bounds))
    bad = wh.checkpoint_table(spark, rs.first_bad_rows(c, a, spans), run.warehouse, f"h5_bad_rows/{run.key}")
    state = wh.checkpoint_table(spark, rs.robot_state(rs.zip_by_position(c, a, bad=bad)), run.warehouse, f"h5_state/{run.key}")
    windows = rs.event_windows(only(events), bounds)
    chunks = rs.chunk_audio(only(audio), c, spans=spans)
    boundaries = rs.segment_boundaries(only(segments))
    writes = list(rs.robot_messages(state).items()) + [
        ("EventCamera", rs.event_messages(windows)),
        ("AudioDataStamped", rs.audio_messages(chunks)),
        ("SegmentInfo", rs.segment_messages(boundaries)),
    ]
    if frames is not None:
        writes.append(("CompressedImage", rs.camera_messages(rs.frame_timestamps(only_frames(frames, chosen), c))))
    run.write_all(writes, rs.DATASET_ID)

    # Records cut off because a field row is missing go to rejects.
    # A wrong width doesn't end a topic here; such records are kept as they are.
    cuts = rs.topic_cuts(bad.withColumn("first_bad_width", F.lit(None).cast("long")))
    cut_rows = rs.rejected_records(c, cuts)
    expected = rs_expected_counts(c, a, only(events), only(audio), only(segments), chosen, available, spans, bounds).withColumnRenamed(
        "expected", "expected_count"
    )
    missing = rs.missing_sources(chosen, available)
    # A topic without one of its sources is empty; its clock samples are no failed records.
    empty = missing.select(F.col("source_file").alias("source_path"), "topic")
    cut_rows = cut_rows.join(empty, ["source_path", "topic"], "left_anti")
    formats = topic_formats(chosen, only(audio), c, spans).select("source_file", "topic", as_details().alias("details"))
    declared = (
        rs.declared_topics(chosen)
        .select("source_file", "topic", "ontology")
        .join(missing, ["source_file", "topic"], "left")
        .join(expected, ["source_file", "topic"], "left")
        .join(formats, ["source_file", "topic"], "left")
        .select(
            rs.sequence_name(F.col("source_file")).alias("sequence_name"),
            "details",
            "topic",
            "ontology",
            F.col("missing").alias("missing_paths"),
            "expected_count",
        )
    )
    catalog_out = decided.where(F.col("decision") == "ingest").select(
        "sequence_name",
        "backend",
        "source_path",
        "episode_index",
        cat.base_metadata(rs.DATASET_ID, "file", F.col("source_path")).alias("metadata"),
        F.create_map().cast("map<string,string>").alias("details"),
    )
    topics = _publish(run, rs.DATASET_ID, catalog_out, declared, [o for o, _ in writes], cut_rows)

    kind = (
        F.when(F.col("topic").startswith("robot_state/"), F.lit("robot"))
        .when(F.col("topic") == rs.EVENTS_TOPIC, F.lit("events"))
        .when(F.col("topic").isin(list(rs.AUDIO_TOPICS)), F.lit("audio"))
        .when(F.col("topic") == rs.SEGMENT_TOPIC, F.lit("segments"))
        .otherwise(F.lit("camera"))
    )
    per_seq = (
        topics.withColumn("kind", kind)
        .groupBy("sequence_name")
        .pivot("kind", ["robot", "events", "audio", "segments", "camera"])
        .agg(F.sum("message_count"))
    )
    status = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.col("decision") == "ingest", F.lit("ingested"))
        .otherwise(F.lit("skipped"))
    )
    ing = F.col("decision") == "ingest"

    def count(c_: str) -> F.Column:
        return F.when(ing, F.coalesce(F.col(c_), F.lit(0))).otherwise(F.lit(0)).cast("long")

    sizes = h5_files.select("source_file", F.col("length").alias("local_bytes"))
    result = (
        decided.select(F.col("source_path").alias("source_file"), "sequence_name", "failed", "decision")
        .join(per_seq, "sequence_name", "left")
        .join(h5_files.select("source_file", "root"), "source_file", "left")
        .join(sizes, "source_file", "left")
        .select(
            "root",
            "sequence_name",
            "source_file",
            F.col("source_file").alias("source_path"),
            F.lit(None).cast("long").alias("episode_index"),
            status.alias("status"),
            count("robot").alias("robot_messages"),
            count("events").alias("event_windows"),
            count("audio").alias("audio_chunks"),
            count("segments").alias("segment_messages"),
            (count("robot") + count("events") + count("audio") + count("segments") + count("camera")).alias("message_count"),
            F.coalesce("local_bytes", F.lit(0)).alias("local_bytes"),
            F.when(F.col("failed"), F.lit("empty or unreadable recording"))
            .when(F.col("decision") == "skip_duplicate", F.lit("duplicate name"))
            .alias("error"),
        )
    )
    _log(run, rs.DATASET_ID, result)
    return result


def ingest_sound_recordings(
    run: Run, h5_files: DataFrame, tables: dict[str, DataFrame], frames: DataFrame | None, stored: DataFrame
) -> DataFrame:
    """Ingest only recordings without a bad record; the arguments are those of :func:`ingest_recordings`.

    The bad records of a failed recording go to ``rejects``, and nothing else of it is written.  A failed recording
    doesn't keep a later one of the same name out.  Result: ``source_file, sequence_name, status, bad_records, robot_messages``.
    """
    h5 = [tables[k] for k in ("h5_clocks", "h5_arrays", "h5_events", "h5_audio", "h5_segments")]
    clocks, arrays = h5[:2]
    available = rs.available_sources(*h5)
    missing = rs.missing_sources(h5_files, available).select("source_file", F.regexp_replace("topic", "^robot_state/", "").alias("topic"))
    cuts = rs.topic_cuts(rs.first_bad_rows(clocks, arrays)).join(missing, ["source_file", "topic"], "left_anti")
    bad = rs.isolate_topic_errors(cuts).groupBy("source_file").agg(F.sum("rejected").alias("bad_records"))
    flagged = lambda df, c, flag: df.select(c).distinct().withColumn(flag, F.lit(True))
    judged = (
        h5_files.join(bad, "source_file", "left")
        .join(flagged(available, "source_file", "has_rows"), "source_file", "left")
        .join(flagged(existing_names(run, stored), "sequence_name", "is_stored"), "sequence_name", "left")
        .withColumn("bad_records", F.coalesce("bad_records", F.lit(0)).cast("long"))
        .withColumn("broken", (F.col("length") == 0) | F.col("has_rows").isNull() | (F.col("bad_records") > 0))
    )
    first = judged.where("not broken and is_stored is null").groupBy("sequence_name").agg(F.min("source_file").alias("first_file"))
    status = (
        F.when(F.col("is_stored").isNotNull() | (F.col("source_file") > F.col("first_file")), F.lit("skipped"))
        .when(F.col("broken"), F.lit("failed"))
        .otherwise(F.lit("ingested"))
    )
    judged = judged.join(first, "sequence_name", "left").select(*h5_files.columns, "bad_records", status.alias("status"))
    judged = wh.checkpoint_table(run.spark, judged, run.warehouse, f"h5_sound/{run.key}")

    sound = judged.where("status = 'ingested'").select(*h5_files.columns)
    written = ingest_recordings(run, sound, tables, frames, stored).select("source_file", "robot_messages", "message_count")
    failed = judged.where("status = 'failed'").select(F.col("source_file").alias("source_path"))
    rejects = rs.rejected_records(clocks, cuts).join(failed, "source_path", "left_semi")
    wh.write_table(run.warehouse, "rejects", rejects, wh.REJECTS_SCHEMA, rs.DATASET_ID, run.run_id, run.batch)
    result = judged.join(written, "source_file", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("robot_messages", "message_count")}
    )
    reason = F.when(F.col("bad_records") > 0, F.concat("bad_records", F.lit(" bad records"))).otherwise("empty or unreadable recording")
    log = result.select(
        "*",
        F.col("source_file").alias("source_path"),
        F.lit(None).cast("long").alias("episode_index"),
        F.col("length").alias("local_bytes"),
        F.when(F.col("status") == "failed", reason).alias("error"),
    )
    _log(run, rs.DATASET_ID, log)
    return result.select("source_file", "sequence_name", "status", "bad_records", "robot_messages")


def only_frames(frames: DataFrame, chosen: DataFrame) -> DataFrame:
    """Camera frames (``<file>/<camera>``) of the chosen recording files."""
    return (
        frames.withColumn("source_file", F.regexp_extract("video_path", r"^(.*)/[^/]*$", 1))
        .join(chosen, "source_file", "left_semi")
        .drop("source_file")
    )


def rs_expected_counts(
    clocks: DataFrame,
    arrays: DataFrame,
    events: DataFrame,
    audio: DataFrame,
    segments: DataFrame,
    h5_files: DataFrame,
    available: DataFrame | None = None,
    spans: DataFrame | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Messages each declared topic of each recording should produce; 0 when a source is missing.

    Robot topics and cameras: their clock's length; events: window count (a
    closed form of the first and last event time); audio: chunk count from the
    sample count; segments: two boundaries per kept segment.  ``available`` holds
    the sources of the files, ``spans`` their clock spans and ``bounds`` those of their
    events if they are known already.
    """
    spans = spans if spans is not None else rs.clock_spans(clocks)
    clock_len = spans.select("source_file", "clock", F.col("samples").alias("n"))
    robot = clock_len.join(
        F.broadcast(clocks.sparkSession.createDataFrame(
            [(f"robot_state/{t}", clock) for t, (clock, _, _) in rs.ROBOT_TOPICS.items()]
            + [(cam, cam) for cam in rs.CAMERAS],
            "topic string, clock string",
        )),
        "clock",
    ).select("source_file", "topic", "n")
    bounds = bounds if bounds is not None else rs.event_bounds(events)
    windows = bounds.select("source_file", F.lit(rs.EVENTS_TOPIC).alias("topic"), F.col("n_windows").alias("n"))
    chunks = rs.chunk_counts(audio, spans).select("source_file", "topic", "n")
    segs = rs.segment_boundaries(segments).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).select(
        "source_file", F.lit(rs.SEGMENT_TOPIC).alias("topic"), "n"
    )
    counts = robot.unionByName(windows).unionByName(chunks).unionByName(segs)
    available = available if available is not None else rs.available_sources(clocks, arrays, events, audio, segments)
    missing = rs.missing_sources(h5_files, available).select("source_file", "topic", F.lit(True).alias("miss"))
    return (
        rs.declared_topics(h5_files)
        .select("source_file", "topic")
        .join(counts, ["source_file", "topic"], "left")
        .join(missing, ["source_file", "topic"], "left")
        .select(
            "source_file",
            "topic",
            F.when(F.col("miss").isNotNull(), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("expected"),
        )
    )


# ---------------------------------------------------------------------------
# Episode shards
# ---------------------------------------------------------------------------


def present_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Episode records whose shard file is listed on disk."""
    listed = files.select(F.col("path").alias("shard_path")).distinct()
    return records.join(listed, "shard_path", "left_semi")


def decide_shards(run: Run, eps: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``decision`` about every shard episode of the batch."""
    decided = run.within(cat.skip_decisions(shard_catalog_rows(eps), existing_names(run, stored)))
    return wh.checkpoint_table(run.spark, decided, run.warehouse, f"rt1_decisions/{run.key}")


def shard_catalog_rows(eps: DataFrame) -> DataFrame:
    return eps.select(
        "sequence_name",
        F.lit(tfds.DATASET_ID).alias("dataset_id"),
        F.lit("tfds").alias("backend"),
        F.col("shard_path").alias("source_path"),
        "episode_index",
        "record_ordinal",
    )


@journaled(tfds.DATASET_ID)
def ingest_shards(run: Run, records: DataFrame, manifests: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Ingest available episode-shard episodes on the synthetic 3 Hz clock.

    Episodes are found and numbered once; every message type then reads its own step values of the chosen records.

    Result: ``root, sequence_name, episode_index, shard_path, steps, status,
    message_count, last_timestamp_ns``.
    """
    eps = tfds.episodes(present_records(records, files), manifests).drop("steps")
    eps = wh.checkpoint_table(run.spark, eps, run.warehouse, f"rt1_episodes/{run.key}")
    decided = decide_shards(run, eps, stored)
    chosen = decided.where(F.col("decision") == "ingest")
    chosen = chosen.select(F.col("source_path").alias("shard_path"), "record_ordinal", "episode_index", "sequence_name").distinct()
    eps_in = records.select("shard_path", "record_ordinal", "steps", tfds.step_count()).join(chosen, ["shard_path", "record_ordinal"])

    writes = shard_messages(eps_in)
    run.write_all(writes, tfds.DATASET_ID)

    terminate = tfds.terminate_steps(eps_in).where(F.col("error").isNotNull()).select(
        "sequence_name",
        F.lit("step/action/terminate_episode").alias("topic"),
        F.col("step").alias("msg_index"),
        F.lit(None).cast("string").alias("source_path"),
        "error",
    )
    short = tfds.topic_counts(eps_in).where(F.col("expected") < F.col("n_steps")).select(
        "sequence_name",
        "topic",
        F.explode(F.sequence(F.col("expected"), F.col("n_steps") - 1)).alias("msg_index"),
        F.lit(None).cast("string").alias("source_path"),
        F.lit("short_leaf").alias("error"),
    )
    rejects = terminate.unionByName(short)
    declared = tfds.topic_counts(eps_in).select(
        "sequence_name", "topic", F.lit(None).cast("string").alias("ontology"), F.col("expected").alias("expected_count")
    )
    onto_map = F.create_map(*[x for t, o in tfds.TOPIC_ONTOLOGY.items() for x in (F.lit(t), F.lit(o))])
    declared = declared.withColumn("ontology", onto_map[F.col("topic")])
    catalog_out = decided.where(F.col("decision") == "ingest").select(
        "sequence_name",
        "backend",
        "source_path",
        "episode_index",
        cat.base_metadata(
            tfds.DATASET_ID, "tfds", F.col("source_path"), step_rate_hz=str(tfds.STEP_RATE_HZ), synthetic_step_timestamps="true"
        ).alias("metadata"),
        F.create_map(
            F.lit("episode_index"),
            F.col("episode_index").cast("string"),
            F.lit("source_path"),
            F.col("source_path"),
        ).alias("details"),
    )
    topics = _publish(run, tfds.DATASET_ID, catalog_out, declared, [o for o, _ in writes], rejects)
    per_seq = topics.groupBy("sequence_name").agg(F.sum("message_count").alias("written"))
    sizes = cat.source_bytes(shard_catalog_rows(eps), files).select("source_path", "episode_index", "local_bytes")
    ing = F.col("decision") == "ingest"
    result = (
        decided.join(eps.select(F.col("shard_path").alias("source_path"), "episode_index", "n_steps", F.col("root").alias("folder")), ["source_path", "episode_index"])
        .join(files.select(F.col("path").alias("source_path"), F.col("root").alias("listed_root")).dropDuplicates(["source_path"]), "source_path", "left")
        .withColumn("root", F.coalesce("listed_root", "folder"))
        .join(per_seq, "sequence_name", "left")
        .join(sizes, ["source_path", "episode_index"], "left")
        .select(
            "root",
            "sequence_name",
            "episode_index",
            F.col("source_path").alias("shard_path"),
            "source_path",
            F.col("n_steps").alias("steps"),
            F.when(ing, F.lit("ingested")).otherwise(F.lit("skipped")).alias("status"),
            F.when(ing, F.coalesce("written", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("message_count"),
            F.when(F.col("n_steps") > 0, step_clock_ns(F.col("n_steps") - 1)).alias("last_timestamp_ns"),
            F.coalesce("local_bytes", F.lit(0)).alias("local_bytes"),
            F.when(F.col("decision") == "skip_duplicate", F.lit("duplicate name")).alias("error"),
        )
    )
    _log(run, tfds.DATASET_ID, result)
    return result


def shard_messages(eps: DataFrame) -> list[tuple[str, DataFrame]]:
    """The 24 per-step topics of episodes as typed messages, grouped by type."""
    base = ["sequence_name", "topic", F.col("step").alias("msg_index"), "timestamp_ns"]
    v = F.col("values")

    def v3(off: int) -> F.Column:
        return F.struct(F.get(v, off).alias("x"), F.get(v, off + 1).alias("y"), F.get(v, off + 2).alias("z"))

    geo_data = {
        "Vector2d": F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")),
        "Vector3d": v3(0),
        "Quaternion": F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"), F.get(v, 2).alias("z"), F.get(v, 3).alias("w")),
        "Pose": F.struct(
            v3(0).alias("position"),
            F.struct(F.get(v, 3).alias("x"), F.get(v, 4).alias("y"), F.get(v, 5).alias("z"), F.get(v, 6).alias("w")).alias("orientation"),
        ),
        "Vector3dBounds": F.struct(v3(0).alias("min"), v3(3).alias("max")),
        "Vector3dFrame": F.struct(v3(0).alias("x_axis"), v3(3).alias("y_axis"), v3(6).alias("z_axis")),
        "WorkspaceBounds": F.struct(
            F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.slice(v, i * 3 + 1, 3)).alias("values")
        ),
    }
    out: list[tuple[str, DataFrame]] = [
        ("Boolean", tfds.scalar_steps(eps, tfds.BOOL_FEATURES)
         .select(*base, F.struct(F.col("bool_value").alias("data")).alias("data"))),
        ("Floating32", tfds.scalar_steps(eps, tfds.FLOAT_FEATURES)
         .select(*base, F.struct(F.col("float_value").alias("data")).alias("data"))),
        ("String", tfds.scalar_steps(eps, tfds.STRING_FEATURES)
         .select(*base, F.struct(F.col("string_value").alias("data")).alias("data"))),
    ]
    for name, data in geo_data.items():
        features = [p for p, (ontology, _) in tfds.GEOMETRY_FEATURES.items() if ontology == name]
        out.append((name, tfds.geometry_steps(eps, features).select(*base, data.alias("data"))))
    term = tfds.terminate_steps(eps).where(F.col("error").isNull())
    out.append(
        (
            "TerminateEpisode",
            term.select(
                "sequence_name",
                F.lit(tfds.topic_of(tfds.TERMINATE_FEATURE)).alias("topic"),
                F.col("step").alias("msg_index"),
                "timestamp_ns",
                F.struct("terminate_episode").alias("data"),
            ),
        )
    )
    emb = tfds.embedding_steps(eps)
    out.append(
        (
            "TextEmbedding",
            emb.select(
                "sequence_name",
                F.lit(tfds.topic_of(tfds.EMBEDDING_FEATURE)).alias("topic"),
                F.col("step").alias("msg_index"),
                "timestamp_ns",
                F.struct("values").alias("data"),
            ),
        )
    )
    img = tfds.image_steps(eps)
    out.append(
        (
            "CompressedImage",
            img.select(
                "sequence_name",
                F.lit(tfds.topic_of(tfds.IMAGE_FEATURE)).alias("topic"),
                F.col("step").alias("msg_index"),
                "timestamp_ns",
                F.struct(F.col("image").alias("data"), "format").alias("data"),
            ),
        )
    )
    return out


# ---------------------------------------------------------------------------
# ROS bags
# ---------------------------------------------------------------------------


def bag_file_table(files: DataFrame) -> DataFrame:
    """Bag files under a root (any depth), ``._`` junk dropped: ``root, bag_path, length, sequence_name``."""
    rel = with_rel_path(files)
    return (
        rel.where(F.col("path").endswith(".bag") & ~file_name(F.col("path")).startswith("._"))
        .select("root", F.col("path").alias("bag_path"), "length", mml.sequence_name(F.col("path")).alias("sequence_name"))
        .dropDuplicates(["bag_path"])
    )


def bag_messages_by_type(msgs: DataFrame) -> tuple[list[tuple[str, DataFrame]], DataFrame]:
    """Normalized bag messages per target type, and the rejected ones with their error."""
    base = ["sequence_name", "topic", "msg_index", "timestamp_ns"]
    aud = mml.audio(msgs)
    torque = mml.joint_torque_command(msgs)
    tactile = mml.tekscan_sensor(msgs)
    std = mml.standard_messages(msgs)
    ok = F.col("error").isNull()
    writes = [
        ("AudioData", aud.where(ok & (F.col("topic") == mml.AUDIO_DATA_TOPIC)).select(*base, F.struct("data").alias("data"))),
        (
            "AudioInfo",
            aud.where(ok & (F.col("topic") == mml.AUDIO_INFO_TOPIC)).select(
                *base, F.struct("channels", "sample_rate", "sample_format", "bitrate", "coding_format").alias("data")
            ),
        ),
        (
            "JointTorqueCommand",
            torque.where(ok).select(
                "sequence_name", F.lit(mml.TORQUE_TOPIC).alias("topic"), "msg_index", "timestamp_ns", F.struct("names", "torques").alias("data")
            ),
        ),
        (
            "TekscanSensor",
            tactile.where(ok).select(
                "sequence_name", F.lit(mml.TACTILE_TOPIC).alias("topic"), "msg_index", "timestamp_ns", F.struct("values", "rows", "cols").alias("data")
            ),
        ),
        (
            "RobotJoint",
            std.where(F.col("topic").isin(mml.JOINT_STATE_TOPICS)).select(
                *base, F.struct("names", "positions", "velocities", "efforts").alias("data")
            ),
        ),
        ("Pose", std.where(F.col("topic") == mml.POSE_TOPIC).select(*base, F.struct("position", "orientation").alias("data"))),
        ("String", std.where(F.col("topic") == mml.TEXT_TOPIC).select(*base, F.struct(F.col("text").alias("data")).alias("data"))),
    ]
    rejects = (
        aud.where(~ok).select(*base, "error")
        .unionByName(torque.where(~ok).select("sequence_name", F.lit(mml.TORQUE_TOPIC).alias("topic"), "msg_index", "timestamp_ns", "error"))
        .unionByName(tactile.where(~ok).select("sequence_name", F.lit(mml.TACTILE_TOPIC).alias("topic"), "msg_index", "timestamp_ns", "error"))
        .select("sequence_name", "topic", "msg_index", F.lit(None).cast("string").alias("source_path"), "error")
    )
    return writes, rejects


def decide_bags(run: Run, msgs: DataFrame, bags: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``decision`` about every bag of the batch; ``will`` tells those to ingest, which have messages of a requested topic."""
    per_bag = msgs.groupBy("bag_path").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct(F.when(F.col("topic").isin(mml.REQUESTED_TOPICS), F.col("topic"))).alias("topics_found"),
    )
    catalog_rows = bags.select(
        "sequence_name",
        F.lit(mml.DATASET_ID).alias("dataset_id"),
        F.lit("rosbag").alias("backend"),
        F.col("bag_path").alias("source_path"),
        F.lit(None).cast("long").alias("episode_index"),
    )
    decided = cat.skip_decisions(catalog_rows, existing_names(run, stored)).join(per_bag.withColumnRenamed("bag_path", "source_path"), "source_path", "left")
    will = (F.col("decision") == "ingest") & (F.coalesce("n_messages", F.lit(0)) > 0) & (F.coalesce("topics_found", F.lit(0)) > 0)
    decided = run.within(decided, episode_index=None).withColumn("will", will)
    return wh.checkpoint_table(run.spark, decided, run.warehouse, f"bag_decisions/{run.key}")


@journaled(mml.DATASET_ID)
def ingest_bags(run: Run, bag_messages: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Ingest ROS bags: the eight requested topics per bag, normalized by topic.

    Result: ``root, sequence_name, bag_path, status, topics_found, messages``.
    A bag without any message fails; one without any requested topic is
    skipped.  After publication every ingested bag is checked against the
    catalog; one that is not listed is reported failed.
    """
    spark = run.spark
    bags = bag_file_table(files)
    msgs = mml.messages(bag_messages.join(bags.select("bag_path"), "bag_path", "left_semi"))
    requested = msgs.where(F.col("topic").isin(mml.REQUESTED_TOPICS))
    decided = decide_bags(run, msgs, bags, stored)
    will = F.col("will")
    chosen = decided.where(will).select(F.col("source_path").alias("bag_path"))
    writes, rejects = bag_messages_by_type(requested.join(chosen, "bag_path", "left_semi"))
    run.write_all(writes, mml.DATASET_ID)
    declared = (
        requested.join(chosen, "bag_path", "left_semi")
        .groupBy("sequence_name", "topic")
        .agg(F.min(mml.route(F.col("topic"), F.col("msgtype"))).alias("ontology"), F.count(F.lit(1)).alias("expected_count"))
    )
    catalog_out = decided.where(will).select(
        "sequence_name",
        "backend",
        "source_path",
        "episode_index",
        cat.base_metadata(mml.DATASET_ID, "rosbag", F.col("source_path")).alias("metadata"),
        F.create_map(F.lit("source_path"), F.col("source_path")).alias("details"),
    )
    topics = _publish(run, mml.DATASET_ID, catalog_out, declared, [o for o, _ in writes], rejects)
    per_seq = topics.groupBy("sequence_name").agg(F.sum("message_count").alias("written"))
    listed = wh.catalog(spark, run.warehouse).where((F.col("run_id") == run.run_id) & (F.col("batch") == run.batch)).select("sequence_name").withColumn(
        "listed", F.lit(True)
    )
    status = (
        F.when(F.col("decision") != "ingest", F.lit("skipped"))
        .when(F.coalesce("n_messages", F.lit(0)) == 0, F.lit("failed"))
        .when(F.coalesce("topics_found", F.lit(0)) == 0, F.lit("skipped"))
        .when(F.col("listed").isNull(), F.lit("failed"))
        .otherwise(F.lit("ingested"))
    )
    result = (
        decided.join(per_seq, "sequence_name", "left")
        .join(listed, "sequence_name", "left")
        .join(bags.select(F.col("bag_path").alias("source_path"), "root", "length"), "source_path", "left")
        .select(
            "root",
            "sequence_name",
            F.col("source_path").alias("bag_path"),
            "source_path",
            F.lit(None).cast("long").alias("episode_index"),
            status.alias("status"),
            F.coalesce("topics_found", F.lit(0)).cast("int").alias("topics_found"),
            F.when(will, F.coalesce("written", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("messages"),
            F.when(will, F.coalesce("written", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("message_count"),
            F.coalesce("length", F.lit(0)).cast("long").alias("local_bytes"),
            F.when(F.coalesce("n_messages", F.lit(0)) == 0, F.lit("no messages"))
            .when(F.col("decision") == "skip_duplicate", F.lit("duplicate name"))
            .when(will & F.col("listed").isNull(), F.lit(NOT_LISTED))
            .alias("error"),
        )
    )
    _log(run, mml.DATASET_ID, result)
    return result


# ---------------------------------------------------------------------------
# Every root
# ---------------------------------------------------------------------------

#: Log partition of roots that belong to no known dataset.
NO_DATASET = "none"


def _failed_roots(run: Run, dataset_id: str, roots: DataFrame, error: Column) -> DataFrame:
    """Log roots as failed and return their outcome rows."""
    failed = roots.select(
        "root",
        "dataset_id",
        F.lit(None).cast("string").alias("sequence_name"),
        F.lit(None).cast("string").alias("source_path"),
        F.lit(None).cast("long").alias("episode_index"),
        F.lit("failed").alias("status"),
        F.lit(0).cast("long").alias("message_count"),
        F.lit(0).cast("long").alias("local_bytes"),
        error.alias("error"),
    )
    _log(run, dataset_id, failed)
    return failed


def manifests_under(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Manifests whose file is listed in ``files`` (a manifest may sit in a child folder of its root)."""
    listed = files.select(F.col("path").alias("_manifest_path"))
    keyed = manifests.withColumn("_manifest_path", F.concat(F.col("root"), F.lit("/"), F.col("file_name")))
    return keyed.join(listed, "_manifest_path", "left_semi").drop("_manifest_path")


def steps_of_roots(steps: DataFrame, files: DataFrame, roots: DataFrame) -> DataFrame:
    """Step rows of some roots; a file that isn't listed belongs to the folder three levels above it."""
    listed = files.select(F.col("path").alias("source_path"), F.col("root").alias("_listed"))
    steps = steps.join(listed, "source_path", "left").withColumn("root", F.coalesce("_listed", parent_dir(F.col("source_path"), 3)))
    return steps.join(roots, "root", "left_semi").drop("_listed", "root")


def planned_sequences(run: Run, tables: dict[str, DataFrame], formats: DataFrame) -> DataFrame:
    """The sequences that :func:`ingest_all` would ingest: ``dataset_id, root, source_path, episode_index, sequence_name``."""
    run = replace(run, run_id=f"{run.run_id}-plan")
    stored, listing = tables["stored_sequences"], tables["recording_files"]
    roots = lambda dataset_id: formats.where(F.col("dataset_id") == dataset_id).select("root")
    files = lambda dataset_id: listing.join(roots(dataset_id), "root", "left_semi")
    steps = steps_of_roots(tables["droid_steps"], files(droid.DATASET_ID), roots(droid.DATASET_ID))
    step_episodes = wh.checkpoint_table(run.spark, droid.discover_episodes(steps), run.warehouse, f"droid_episodes/{run.key}")
    bags = bag_file_table(files(mml.DATASET_ID))
    messages = mml.messages(tables["bag_messages"].join(bags.select("bag_path"), "bag_path", "left_semi"))
    shards = files(tfds.DATASET_ID)
    episodes = tfds.episodes(present_records(tables["rt1_episodes"], shards), manifests_under(tables["tfds_manifests"], shards))
    decided = [
        decide_step_tables(run, step_episodes, stored),
        decide_recordings(run, recording_file_table(files(rs.DATASET_ID)), recorded_sources(run, tables), stored),
        decide_shards(run, episodes, stored),
        decide_bags(run, messages, bags, stored).where("will"),
    ]
    columns = ["dataset_id", "source_path", "episode_index", "sequence_name"]
    chosen = functools.reduce(DataFrame.union, (d.where("decision = 'ingest'").select(*columns) for d in decided))
    owners = listing.select(F.col("path").alias("source_path"), "root").dropDuplicates(["source_path"])
    return chosen.join(owners, "source_path", "left").withColumn("root", F.coalesce("root", parent_dir(F.col("source_path"), 3)))


@journaled("all")
def ingest_all(run: Run, tables: dict[str, DataFrame], formats: DataFrame) -> DataFrame:
    """Ingest every root as its dataset; a root that fails stops no other.

    ``formats`` has ``root, dataset_id`` (null when no format matched); a root of an unknown dataset fails.  All roots of a dataset are ingested by one job.
    If the run is limited to some of :func:`planned_sequences`, only the datasets of these have a job.
    Only if it raises are they ingested one by one, each as a run of its own, and those that raise again are reported failed.
    The outcomes are read from the log that the jobs have written, not worked out again.
    """
    spark, stored = run.spark, tables["stored_sequences"]
    fmt = wh.checkpoint_table(spark, formats, run.warehouse, f"formats/{run.key}")
    jobs = {
        droid.DATASET_ID: lambda run, files, roots: ingest_step_tables(run, steps_of_roots(tables["droid_steps"], files, roots), tables["video_frames"], files, stored),
        rs.DATASET_ID: lambda run, files, roots: ingest_recordings(run, recording_file_table(files), tables, tables["video_frames"], stored),
        tfds.DATASET_ID: lambda run, files, roots: ingest_shards(
            run, tables["rt1_episodes"], manifests_under(tables["tfds_manifests"], files), files, stored
        ),
        mml.DATASET_ID: lambda run, files, roots: ingest_bags(run, tables["bag_messages"], files, stored),
    }

    unknown = F.when(F.col("dataset_id").isNull(), F.lit("no dataset format matched")).otherwise(F.lit("unknown dataset"))
    no_job = F.col("dataset_id").isNull() | ~F.col("dataset_id").isin(list(jobs))
    parts = [_failed_roots(run, NO_DATASET, fmt.where(no_job & F.lit(run.only is None)), unknown)]
    if run.only is not None:
        wanted = {r["dataset_id"] for r in run.only.select("dataset_id").distinct().collect()}
        jobs = {k: job for k, job in jobs.items() if k in wanted}

    def ingest_roots(dataset_id: str, own_run: Run, roots: DataFrame) -> DataFrame:
        jobs[dataset_id](own_run, tables["recording_files"].join(roots, "root", "left_semi"), roots.select("root"))
        return _logged(own_run, dataset_id).select(
            "root", "dataset_id", "sequence_name", "source_path", "episode_index", "status", "message_count", "local_bytes", "error"
        )

    for dataset_id in jobs:
        roots = fmt.where(F.col("dataset_id") == dataset_id)
        try:
            parts.append(ingest_roots(dataset_id, run, roots))
        except IngestStopped:
            raise
        except Exception:  # find the roots that are to blame
            for n, row in enumerate(roots.select("root").orderBy("root").collect()):  # a dataset has a handful of roots
                one = roots.where(F.col("root") == row["root"])
                own_run = replace(run, run_id=f"{run.run_id}-{dataset_id}-{n}", retry_of=run.run_id)
                try:
                    parts.append(ingest_roots(dataset_id, own_run, one))
                except Exception as error:
                    parts.append(_failed_roots(own_run, dataset_id, one, F.lit(f"{type(error).__name__}: {error}")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Changed sources
# ---------------------------------------------------------------------------


def refresh_actions(stored: DataFrame, steps: DataFrame, files: DataFrame) -> DataFrame:
    """What to do about each step-table sequence that is stored or has a source: ``sequence_name, source_path, episode_index, action``.

    ``new`` isn't stored yet; ``replaced`` has a source file that changed after it was stored (``stored_at``);
    ``orphaned`` has no source any more; all others, also those whose file isn't listed, are ``kept``.  Of sources
    that give the same name the first counts.
    """
    source = F.struct("source_path", F.col("episode_index").cast("long").alias("episode_index"))
    found = droid.discover_episodes(steps).groupBy("sequence_name").agg(F.min(source).alias("source"))
    changed = files.groupBy(F.col("path").alias("source_path")).agg(F.max("modified").alias("modified"))
    known = stored.groupBy("sequence_name").agg(F.max("stored_at").alias("stored_at"), F.lit(True).alias("is_stored"))
    both = found.join(known, "sequence_name", "full").select("sequence_name", "source.*", "stored_at", "is_stored").join(changed, "source_path", "left")
    action = (
        F.when(F.col("is_stored").isNull(), "new")
        .when(F.col("source_path").isNull(), "orphaned")
        .when(F.col("modified") > F.col("stored_at"), "replaced")
        .otherwise("kept")
    )
    return both.select("sequence_name", "source_path", "episode_index", action.alias("action"))


def refresh_step_tables(run: Run, steps: DataFrame, frames: DataFrame, files: DataFrame) -> DataFrame:
    """Ingest new step-table episodes and replace those whose source changed; :func:`refresh_actions` with the ``message_count`` written.

    Publication switches all of them at once: until then readers find the old messages, afterwards the new ones.
    Without a change nothing is written.
    """
    stored = wh.catalog(run.spark, run.warehouse).where(F.col("dataset_id") == droid.DATASET_ID)
    actions = wh.checkpoint_table(run.spark, refresh_actions(stored, steps, files), run.warehouse, f"droid_refresh/{run.key}")
    due = actions.where("action in ('new', 'replaced')")
    if due.isEmpty():
        return actions.withColumn("message_count", F.lit(None).cast("long"))
    written = ingest_step_tables(replace(run, only=due, replaces=True), steps, frames, files, stored)
    return actions.join(written.select("sequence_name", "message_count"), "sequence_name", "left")
