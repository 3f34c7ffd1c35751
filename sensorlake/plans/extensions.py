"""Jobs built on the extension points, and the media jobs that depend on optional codecs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from sensorlake.operators import droid, extensions, mml
from sensorlake.operators import reassemble as rs
from sensorlake.operators.files import with_rel_path
from sensorlake.plans.analytics import joint_state_union
from sensorlake.sources.tables import read_table


def cartesian_speed() -> F.Column:
    """Floating64 message: Euclidean norm of the commanded linear velocity (null unless six values)."""
    v = F.col("action_cartesian_velocity")
    ok = F.coalesce(F.size(v) == 6, F.lit(False))
    speed = F.sqrt(F.get(v, 0) * F.get(v, 0) + F.get(v, 1) * F.get(v, 1) + F.get(v, 2) * F.get(v, 2))
    return F.struct(F.when(ok, speed).alias("data"))


def custom_normalizer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user normalizer registered under an id and applied as a new step-table topic.

    ``droid.cartesian_speed`` maps each step's commanded cartesian velocity to
    its linear speed on ``/action/cartesian_speed``.
    """
    registry = extensions.NormalizerRegistry()
    registry.register("droid.cartesian_speed", "Floating64", cartesian_speed)
    staged = droid.staged_steps(read_table(spark, tables_dir, "droid_steps"))
    msgs = extensions.apply_normalizer(registry, "droid.cartesian_speed", staged, "/action/cartesian_speed")
    return msgs.select("sequence_name", "topic", "msg_index", "timestamp_ns", F.col("data.data").alias("speed"))


# Topics a diagnostics format reads from bags: the log and the transform tree.
DIAGNOSTIC_TOPICS = {"/rosout": "ros.log_text", "/tf": "ros.tf_text"}


def diagnostics_format() -> extensions.DatasetFormat:
    """A format for the diagnostics topics of ROS bags, which the multimodal bag job ignores."""

    def messages(tables: dict[str, DataFrame]) -> DataFrame:
        return mml.messages(tables["bag_messages"]).where(F.col("topic").isin(list(DIAGNOSTIC_TOPICS)))

    def detect(files: DataFrame) -> DataFrame:
        return with_rel_path(files).groupBy("root").agg(F.bool_or(F.col("path").endswith(".bag")).alias("matches"))

    def discover(tables: dict[str, DataFrame]) -> DataFrame:
        return messages(tables).select("sequence_name", F.col("bag_path").alias("source_path")).distinct()

    def read(tables: dict[str, DataFrame]) -> DataFrame:
        return messages(tables).select(
            "sequence_name", "msg_index", "timestamp_ns", "topic", F.coalesce("payload", F.lit("")).alias("payload")
        )

    return extensions.DatasetFormat("ros_diagnostics", detect, discover, read, dict(DIAGNOSTIC_TOPICS))


def custom_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A plugged-in format (bag diagnostics): detection, discovery, topic map and reader run together.

    Returns the String messages of its topics.  Each topic's normalizer keeps
    only that topic's rows, so the fan-out is one scan of the bag messages.
    """
    registry = extensions.NormalizerRegistry()
    for topic, adapter_id in DIAGNOSTIC_TOPICS.items():
        registry.register(
            adapter_id,
            "String",
            lambda t=topic: F.struct(F.when(F.col("topic") == t, F.col("payload")).alias("data")),
        )
    tables = {name: read_table(spark, tables_dir, name) for name in ("recording_files", "bag_messages")}
    fmt = diagnostics_format()
    by_type = extensions.run_format(fmt, registry, tables)
    return by_type["String"].where(F.col("data.data").isNotNull()).select(
        "sequence_name", "topic", "msg_index", "timestamp_ns", F.col("data.data").alias("text")
    )


# A joint-state type for seven-joint arms: names and the three arrays must hold seven values.
ARM_JOINT_STATE = extensions.MessageType(
    "ArmJointState7",
    [
        extensions.FieldSpec("names", ArrayType(StringType()), nullable=False, length=7),
        extensions.FieldSpec("positions", ArrayType(DoubleType()), nullable=False, length=7, min_value=-6.3, max_value=6.3),
    ],
)


def custom_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint-state messages of every dataset checked against a user type for seven-joint arms.

    One row per dataset and rule: rows checked and rows breaking the rule.
    """
    joints = joint_state_union(spark, tables_dir)
    names = F.when(F.size("positions") == 7, F.array(*[F.lit(f"joint_{i}") for i in range(1, 8)]))
    table = joints.select("dataset_id", F.struct(names.alias("names"), F.col("positions")).alias("data"))
    return extensions.check_table(table, ARM_JOINT_STATE, by=["dataset_id"])


def extract_embedded_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One image per frame of the first video stream of each recording's cameras, with its time and format.

    Frames arrive decoded from the recording's embedded videos; the format is
    read from the bytes' signature, and the time follows the camera clock,
    else the container time, else zero.
    """
    timed = rs.frame_timestamps(read_table(spark, tables_dir, "video_frames"), read_table(spark, tables_dir, "h5_clocks"))
    fmt = (
        F.when(F.substring("image", 1, 3) == F.unhex(F.lit("FFD8FF")), F.lit("jpeg"))
        .when(F.substring("image", 1, 4) == F.unhex(F.lit("89504E47")), F.lit("png"))
        .otherwise(F.lit("unknown"))
    )
    return timed.select(
        rs.sequence_name(F.col("source_file")).alias("sequence_name"),
        F.col("camera").alias("topic"),
        F.col("frame_idx").alias("msg_index"),
        "timestamp_ns",
        fmt.alias("format"),
        F.length("image").alias("n_bytes"),
        "image",
    )
