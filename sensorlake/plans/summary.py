"""Headline summaries over normalized messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import droid
from sensorlake.sources.tables import read_table


def episode_pose_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step-table episode: poses recorded on the observed cartesian position, the time they span,
    and the final orientation (the message with the highest position in the episode).

    Pose messages are built from the step rows, then reduced with partial
    aggregates (``count``, ``min``/``max``, ``max_by``), so a very long episode
    is combined map-side and never gathered into one task.
    """
    steps = droid.staged_steps(read_table(spark, tables_dir, "droid_steps"))
    # Files of one name in two folders give equal sequence names, so the file and episode travel along in the name's place.
    named = steps.withColumn("sequence_name", F.struct("source_path", "episode_index", "sequence_name"))
    poses = droid.pose_messages(named).where(F.col("topic") == "/observation/state/cartesian_position")
    last = F.max_by(F.col("data.orientation"), F.col("msg_index"))
    return poses.groupBy("sequence_name").agg(
        F.count(F.lit(1)).alias("poses"),
        (F.max("timestamp_ns") - F.min("timestamp_ns")).alias("duration_ns"),
        F.count(F.when(F.col("malformed"), F.lit(1))).alias("malformed"),
        last.alias("final_orientation"),
    ).select(
        "sequence_name.sequence_name",
        "poses",
        "duration_ns",
        "malformed",
        F.col("final_orientation.x").alias("final_qx"),
        F.col("final_orientation.y").alias("final_qy"),
        F.col("final_orientation.z").alias("final_qz"),
        F.col("final_orientation.w").alias("final_qw"),
    )
