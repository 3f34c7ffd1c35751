"""Turn raw documents into training tokens: a run of stages, each over all that the one before kept.

``run`` writes each stage's result as Parquet in the shared folder and reads it again, so a
lost executor costs a part of one stage only.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, decontamination, personal_data, quality, simhash
from sensorlake.llm.queries import tokens_of_folder
from sensorlake.llm.storage import stage
from sensorlake.sources.tables import read_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def carrying(apply):
    """Let a stage see the columns of ``documents`` only; further ones travel in a struct, so their names can't clash."""

    @functools.wraps(apply)
    def stage_of(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        extra = [c for c in docs.columns if c not in COLUMNS]
        own = docs.select(*COLUMNS, *([F.struct(*extra).alias("_extra")] if extra else []))
        return apply(spark, own, sf_dir).select(*(F.col("_extra")[c].alias(c) if c in extra else c for c in docs.columns))

    return stage_of


@carrying
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    trusted = quality.trusted_ids(read_table(spark, sf_dir, "labels"))
    return quality.classify(docs, trusted).where("keep").select(*docs.columns)


@carrying
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id (null before all), and one of its repeated rows.

    Different texts that share an id are documents of their own; among near duplicates with the same id a hash of the text decides.
    """
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(keyed, "_key", words=4, distance=4)
    dropped = groups.where("component_id != _key").select("_key").distinct()
    return keyed.join(dropped, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)


@carrying
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


@carrying
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    clean = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its tokens."""
    encoded = bpe.encode(docs, tokens_of_folder(), keep=[c for c in docs.columns if c not in ("text", "n_chars")])
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
