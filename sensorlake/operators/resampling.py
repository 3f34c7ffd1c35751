"""Robot state on one time base: every topic's latest value at the end of each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.reassemble import top_level_segments
from sensorlake.operators.timeseries import interval_lookup

STEP_NS = 100_000_000
#: Steps that one task puts in order.
STEPS_PER_BLOCK = 4096
#: Output column: topic and field it is held from.
HELD = {
    "joint_positions": ("robot_state/joint_state", "positions"),
    "position": ("robot_state/pose", "position"),
    "orientation": ("robot_state/pose", "orientation"),
    "linear": ("robot_state/velocity", "linear"),
    "force": ("robot_state/measured_force_torque", "force"),
    "gripper_positions": ("robot_state/end_effector", "positions"),
}


def resample(state: DataFrame, step_ns: int = STEP_NS) -> DataFrame:
    """One row per recording and step that has a message, with the latest value of each topic before the step's end.

    ``state`` has robot-state rows.  Messages are first reduced to the latest of
    each step.  Values are then carried on within blocks of steps, and from block
    to block through a small table, so a long recording is spread over tasks.
    """
    latest = [
        F.max(F.when(F.col("topic") == topic, F.struct("timestamp_ns", "msg_index", F.col(field).alias("value")))).alias(name)
        for name, (topic, field) in HELD.items()
    ]
    step = F.col("timestamp_ns") - F.pmod("timestamp_ns", F.lit(step_ns))
    steps = state.where("timestamp_ns is not null").groupBy("source_file", step.alias("step_ns")).agg(*latest)
    steps = steps.withColumn("block", F.floor(F.col("step_ns") / (step_ns * STEPS_PER_BLOCK)))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("source_file", "block").agg(*(F.max(name).alias(name) for name in HELD))
    blocks = blocks.select("source_file", "block", *(F.max(name).over(earlier).alias(f"earlier_{name}") for name in HELD))
    so_far = Window.partitionBy("source_file", "block").orderBy("step_ns")
    held = [F.coalesce(F.max(name).over(so_far), f"earlier_{name}")["value"].alias(name) for name in HELD]
    return steps.join(blocks, ["source_file", "block"]).select("source_file", "step_ns", *held)


def with_segments(steps: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``steps`` with ``segment_key`` and ``success`` of the top-level segment they begin in (lowest key wins)."""
    segments = top_level_segments(boundaries).withColumn("key_number", F.col("segment_key").try_cast("long"))
    return interval_lookup(
        steps, segments, ["source_file"], ["step_ns"], "step_ns", "start_ns", "end_ns", "key_number", ["segment_key", "success"]
    )
