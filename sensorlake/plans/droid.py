"""Step-table jobs: each reads the staging tables of a folder and returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import build_episode_path, parse_episode_path
from sensorlake.operators import droid
from sensorlake.session import fresh_warehouse, new_run_id
from sensorlake.sources import warehouse as wh
from sensorlake.sources.tables import read_table


def _steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "droid_steps")


def discover_parquet_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct episodes of every step-table data file with their step-row counts."""
    return droid.discover_episodes(_steps(spark, tables_dir)).select("source_path", "episode_index", "sequence_name", "rows")


def project_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every episode's step rows in file order, renamed, with the nanosecond clock."""
    return droid.project_episode(droid.staged_steps(_steps(spark, tables_dir)))


def droid_joint_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and commanded joint positions as joint-state messages."""
    m = droid.joint_state_messages(droid.staged_steps(_steps(spark, tables_dir)))
    return m.select("sequence_name", "topic", "msg_index", "timestamp_ns", "data.*")


def droid_pose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cartesian positions and camera extrinsics as poses with quaternions."""
    m = droid.pose_messages(droid.staged_steps(_steps(spark, tables_dir)))
    return m.select(
        "sequence_name",
        "topic",
        "msg_index",
        "timestamp_ns",
        F.col("data.position.x").alias("px"),
        F.col("data.position.y").alias("py"),
        F.col("data.position.z").alias("pz"),
        F.col("data.orientation.x").alias("qx"),
        F.col("data.orientation.y").alias("qy"),
        F.col("data.orientation.z").alias("qz"),
        F.col("data.orientation.w").alias("qw"),
        "malformed",
    )


def droid_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commanded cartesian velocity as linear and angular vectors."""
    m = droid.velocity_messages(droid.staged_steps(_steps(spark, tables_dir)))
    return m.select("sequence_name", "msg_index", "timestamp_ns", "data.linear", "data.angular", "malformed")


def droid_end_effector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gripper position and commanded gripper motion as end-effector messages."""
    m = droid.end_effector_messages(droid.staged_steps(_steps(spark, tables_dir)))
    return m.select(
        "sequence_name", "topic", "msg_index", "timestamp_ns", "data.positions", "data.velocities", "data.efforts"
    )


def droid_scalar_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-step flags and counters as typed scalar messages."""
    m = droid.scalar_messages(droid.staged_steps(_steps(spark, tables_dir)))
    return m.select("sequence_name", "topic", "msg_index", "timestamp_ns", "bool_value", "double_value", "long_value")


def episode_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each episode's descriptive metadata from its first row."""
    return droid.episode_metadata(_steps(spark, tables_dir))


def episode_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Virtual episode paths ``stem@@NNNNNN.ext`` built and parsed back."""
    eps = droid.discover_episodes(_steps(spark, tables_dir))
    virtual = build_episode_path(F.col("source_path"), F.col("episode_index"))
    parsed_path, parsed_episode = parse_episode_path(F.col("virtual_path"))
    return (
        eps.select("source_path", "episode_index", virtual.alias("virtual_path"))
        .withColumn("parsed_path", parsed_path)
        .withColumn("parsed_episode", parsed_episode)
    )


def order_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discovery order of episodes; among equal names the first in that order wins.

    The ordinal is a distributed global rank (range-partitioned sort plus
    per-partition offsets); the name rank is a window per name, whose groups
    hold only the few files that share a stem.
    """
    from pyspark.sql import Window

    from sensorlake.operators.ordering import global_rank

    eps = droid.discover_episodes(_steps(spark, tables_dir)).withColumn("_path", F.col("source_path").cast("binary"))
    by_name = Window.partitionBy("sequence_name").orderBy("_path", "episode_index")
    ranked = global_rank(eps, ["_path", "episode_index"], "ordinal")
    return ranked.select(
        "source_path",
        "episode_index",
        "sequence_name",
        "ordinal",
        F.row_number().over(by_name).cast("int").alias("name_rank"),
    ).withColumn("winner", F.col("name_rank") == 1)


def validate_step_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per data file, column and defect kind; rows without an episode go to ``rejects``."""
    steps = _steps(spark, tables_dir)
    wh.write_table(fresh_warehouse(spark), "rejects", droid.quarantined_rows(steps), wh.REJECTS_SCHEMA, droid.DATASET_ID, new_run_id())
    return droid.validate_step_schema(steps)


def audit_malformed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of silently repaired values per step-table topic."""
    return droid.audit_malformed_values(_steps(spark, tables_dir))


def episode_success_by_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episode success rate and mean length per task category and building."""
    return droid.episode_success_by_task(_steps(spark, tables_dir))


def approx_distinct_instructions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct language instructions per task category."""
    return droid.approx_distinct_instructions(_steps(spark, tables_dir))


def match_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video of each data file and camera."""
    return droid.match_videos(_steps(spark, tables_dir), read_table(spark, tables_dir, "video_frames"))


def align_episode_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video frames attached to episode steps."""
    return droid.align_episode_frames(_steps(spark, tables_dir), read_table(spark, tables_dir, "video_frames"))
