"""Output tables of ingest runs, as plain Parquet folders under one warehouse folder.

Layout (``<wh>`` is the warehouse folder, on storage every executor can reach):

``<wh>/messages/<Type>/…``  one table per message type:
    ``sequence_name, topic, msg_index, timestamp_ns, data``
``<wh>/topics/…``           one row per declared topic of an ingested sequence
``<wh>/rejects/…``          records that failed normalization, with the error
``<wh>/sequences/…``        catalog entries: one row per ingested sequence
``<wh>/ingest_log/…``       one row per discovered sequence and its outcome
``<wh>/journal/…``          start, publication and end of every job, a small file each
``<wh>/staging/…``          intermediate tables that cut long lineages

All but the last are partitioned by ``dataset_id``, ``run_id`` and ``batch``; a run may
finish its sequences in several batches.

Publication: a batch's messages are written first, then its catalog entries, and last
one journal file.  That file makes all its entries valid in one step.  A sequence that
is published again gets a new entry; of several, the latest counts.  Readers see
messages only through :func:`visible_messages`, a semi-join with the current entries.
A run that dies part way therefore never exposes a partial sequence, and readers find
either the old or the new messages of a replaced one.

Every write replaces only its own partitions (dynamic partition overwrite), so
re-running a failed write job with the same run id is idempotent.  Tables are never
partitioned by sequence: a dataset can hold hundreds of thousands of recordings.
"""

from __future__ import annotations

import functools
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, TimestampType

from sensorlake.schemas import ONTOLOGY

PARTITIONS = ["dataset_id", "run_id", "batch"]
MESSAGE_COLUMNS = ["sequence_name", "topic", "msg_index", "timestamp_ns", "data"]

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
    "map<string,string>": MapType(StringType(), StringType()),
}


def _schema(spec: str) -> StructType:
    """``"a string, b bigint"`` as a struct type, without needing a running session."""
    fields = [part.strip().split(" ", 1) for part in spec.split(", ")]
    return StructType([StructField(n, _TYPES[t.strip()], True) for n, t in fields])


SEQUENCES_SCHEMA = _schema(
    "sequence_name string, backend string, source_path string, episode_index bigint, "
    "metadata map<string,string>, details map<string,string>, stored_bytes bigint, stored_at timestamp, dataset_id string, run_id string, batch bigint"
)
TOPICS_SCHEMA = _schema(
    "sequence_name string, topic string, ontology string, status string, missing_paths array<string>, "
    "expected_count bigint, message_count bigint, stored_bytes bigint, details map<string,string>, dataset_id string, run_id string, batch bigint"
)
REJECTS_SCHEMA = _schema(
    "sequence_name string, topic string, msg_index bigint, source_path string, error string, dataset_id string, run_id string, batch bigint"
)
LOG_SCHEMA = _schema(
    "root string, source_path string, episode_index bigint, sequence_name string, status string, "
    "local_bytes bigint, message_count bigint, error string, dataset_id string, run_id string, batch bigint"
)
JOURNAL_SCHEMA = _schema("at timestamp, error string, dataset_id string, run_id string, batch bigint, event string")
MESSAGE_KEY_SCHEMA = _schema(
    "sequence_name string, topic string, msg_index bigint, timestamp_ns bigint, dataset_id string, run_id string, batch bigint"
)


def table_path(warehouse: str, *parts: str) -> str:
    return "/".join([warehouse.rstrip("/"), *parts])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> None:
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path)


def write_messages(warehouse: str, ontology: str, messages: DataFrame, dataset_id: str, run_id: str, batch: int = 0) -> None:
    """Append one dataset's messages of one type for one run.

    Rows are sorted within each task by sequence, topic and position, which
    keeps a sequence's messages together in the files for later range reads.
    """
    data_type = ONTOLOGY[ontology]
    rows = messages.select(
        "sequence_name",
        "topic",
        F.col("msg_index").cast("long").alias("msg_index"),
        F.col("timestamp_ns").cast("long").alias("timestamp_ns"),
        F.col("data").cast(data_type).alias("data"),
        F.lit(dataset_id).alias("dataset_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(batch).alias("batch"),
    )
    _write(rows, table_path(warehouse, "messages", ontology), ["sequence_name", "topic", "msg_index"])


def read_messages(spark: SparkSession, warehouse: str, ontology: str) -> DataFrame:
    schema = StructType(list(MESSAGE_KEY_SCHEMA.fields)).add("data", ONTOLOGY[ontology])
    return read_or_empty(spark, table_path(warehouse, "messages", ontology), schema)


def write_table(warehouse: str, name: str, rows: DataFrame, schema: StructType, dataset_id: str, run_id: str, batch: int = 0) -> None:
    """Write one batch's rows of a bookkeeping table (topics, rejects, sequences, ingest_log)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in PARTITIONS]
    out = rows.select(*cols, F.lit(dataset_id).alias("dataset_id"), F.lit(run_id).alias("run_id"), F.lit(batch).alias("batch"))
    _write(out, table_path(warehouse, name))


def read_table(spark: SparkSession, warehouse: str, name: str, schema: StructType) -> DataFrame:
    return read_or_empty(spark, table_path(warehouse, name), schema)


def mark(spark: SparkSession, warehouse: str, event: str, dataset_id: str, run_id: str, batch: int, error: str | None = None) -> None:
    """Note the ``start``, ``publish`` or ``end`` of a job in a file of its own; a repeated mark replaces the earlier one."""
    parts = {"dataset_id": dataset_id, "run_id": run_id, "batch": batch, "event": event}
    row = spark.createDataFrame([(datetime.now(timezone.utc), error)], "at timestamp, error string")
    row.coalesce(1).write.mode("overwrite").parquet(table_path(warehouse, "journal", *(f"{k}={v}" for k, v in parts.items())))


def journal(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "journal", JOURNAL_SCHEMA)


def published_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every valid catalog entry, replaced ones too, with the time it was ``published_at``."""
    marks = journal(spark, warehouse).where("event = 'publish'").select(*PARTITIONS, F.col("at").alias("published_at"))
    return read_table(spark, warehouse, "sequences", SEQUENCES_SCHEMA).join(marks, PARTITIONS)


def catalog(spark: SparkSession, warehouse: str) -> DataFrame:
    """Published sequences of every run, each with its latest entry."""
    latest = F.max_by(F.struct(*SEQUENCES_SCHEMA.names), F.struct("published_at", "run_id", "batch"))
    return published_entries(spark, warehouse).groupBy("sequence_name").agg(latest.alias("entry")).select("entry.*")


def runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each run's ``started_at``, ``ended_at``, number of ``published`` sequences and ``status``.

    A run with a job that started and never ended is ``interrupted``: its process died.  One that is still
    at work looks the same.  A run with an error is ``failed``, any other ``finished``.
    """
    at = lambda event: F.max(F.when(F.col("event") == event, F.col("at")))
    jobs = journal(spark, warehouse).groupBy(*PARTITIONS).agg(at("start").alias("start"), at("end").alias("end"), F.max("error").alias("error"))
    status = (
        F.when(F.bool_or(F.col("start").isNotNull() & F.col("end").isNull()), "interrupted").when(F.count("error") > 0, "failed").otherwise("finished")
    )
    found = jobs.groupBy("run_id").agg(F.min("start").alias("started_at"), F.max("end").alias("ended_at"), status.alias("status"))
    published = published_entries(spark, warehouse).groupBy("run_id").agg(F.count("*").alias("published"))
    found = found.join(published, "run_id", "left").withColumn("published", F.coalesce("published", F.lit(0)))
    return found.withColumn("ended_at", F.when(F.col("status") != "interrupted", F.col("ended_at")))


def visible_messages(spark: SparkSession, warehouse: str, ontology: str) -> DataFrame:
    """Messages of published sequences only: those of half-written and of replaced sequences stay hidden."""
    current = catalog(spark, warehouse).select("sequence_name", "run_id", "batch")
    return read_messages(spark, warehouse, ontology).join(current, ["sequence_name", "run_id", "batch"], "left_semi")


def visible_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """How many messages of each type readers find for each published sequence: ``sequence_name, ontology, messages``; no row for none."""
    key = ["sequence_name", "run_id", "batch"]
    read = lambda o: read_or_empty(spark, table_path(warehouse, "messages", o), MESSAGE_KEY_SCHEMA)
    counts = [read(o).groupBy(*key).agg(F.count("*").alias("messages")).withColumn("ontology", F.lit(o)) for o in sorted(ONTOLOGY)]
    current = catalog(spark, warehouse).select(*key)
    return functools.reduce(DataFrame.union, counts).join(current, key).select("sequence_name", "ontology", "messages")


def import_entries(spark: SparkSession, warehouse: str, stored: DataFrame, dataset_id: str, run_id: str) -> None:
    """Enter the sequences of another catalog (``sequence_name, stored_at, stored_bytes``), whose messages lie elsewhere."""
    known = [c for c in SEQUENCES_SCHEMA.names if c in stored.columns]
    others = {f.name: F.lit(None).cast(f.dataType) for f in SEQUENCES_SCHEMA if f.name not in stored.columns}
    write_table(warehouse, "sequences", stored.select(*known).withColumns(others), SEQUENCES_SCHEMA, dataset_id, run_id)
    mark(spark, warehouse, "publish", dataset_id, run_id, 0)


def written_counts(spark: SparkSession, warehouse: str, ontologies: list[str], dataset_id: str, run_id: str, batch: int = 0) -> DataFrame:
    """Messages and stored bytes per (sequence, topic) of one batch of a dataset's run, read back from the written tables.

    Only the key columns are read, and the partition filters prune every other
    dataset and run, and each file is read once.  The bytes of a file, whose name
    no other has, are shared out by the number of its messages.
    """
    parts = [
        spark.read.schema(MESSAGE_KEY_SCHEMA)
        .parquet(table_path(warehouse, "messages", o))
        .where((F.col("dataset_id") == dataset_id) & (F.col("run_id") == run_id) & (F.col("batch") == batch))
        .groupBy("sequence_name", "topic", F.col("_metadata.file_name").alias("file"))
        .agg(F.count(F.lit(1)).alias("n"), F.first("_metadata.file_size").alias("size"))
        for o in sorted(set(ontologies))
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    a_message = F.col("size") / F.sum("n").over(Window.partitionBy("file"))
    return union.withColumn("bytes", F.col("n") * a_message).groupBy("sequence_name", "topic").agg(
        F.sum("n").alias("message_count"), F.round(F.sum("bytes")).cast("long").alias("stored_bytes")
    )


def checkpoint_table(spark: SparkSession, df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Write ``df`` to a staging table and read it back, cutting its lineage.

    Later jobs read the written files instead of recomputing the plan, and a
    lost executor costs only a re-read, not a recomputation from the sources.
    """
    path = table_path(warehouse, "staging", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
