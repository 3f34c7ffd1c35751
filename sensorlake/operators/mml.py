"""ROS bag recordings: messages of requested topics normalized by topic.

A sequence is one bag, named ``mml_<stem>``.  Raw topic names are normalized
(trimmed, one leading ``/``) before any matching.  Eight topics are requested;
four have per-topic normalizers that override the message-type default, which
matters because torque commands and tactile frames share one ROS type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.names import file_stem, normalize_topic, topic_error
from sensorlake.operators.ordering import DEFAULT_BLOCK
from sensorlake.schemas import AUDIO_CODING_FORMATS

DATASET_ID = "mml"

# Topics requested from every bag.
REQUESTED_TOPICS = [
    "/audio/audio",
    "/audio/audio_info",
    "/iiwa/TorqueController/command",
    "/tekscan/frame",
    "/allegro_hand_right/joint_states",
    "/iiwa/joint_states",
    "/iiwa/eePose",
    "/trialInfo",
]
# Per-topic target types; they beat the message-type defaults below.
TOPIC_OVERRIDES = {
    "/audio/audio": "AudioData",
    "/audio/audio_info": "AudioInfo",
    "/iiwa/TorqueController/command": "JointTorqueCommand",
    "/tekscan/frame": "TekscanSensor",
}
# Target type of each ROS message type without a topic override.
TYPE_DEFAULTS = {
    "sensor_msgs/JointState": "RobotJoint",
    "geometry_msgs/PoseStamped": "Pose",
    "std_msgs/String": "String",
}
JOINT_STATE_TOPICS = ["/allegro_hand_right/joint_states", "/iiwa/joint_states"]
POSE_TOPIC = "/iiwa/eePose"
TEXT_TOPIC = "/trialInfo"
TORQUE_TOPIC = "/iiwa/TorqueController/command"
TACTILE_TOPIC = "/tekscan/frame"
AUDIO_DATA_TOPIC = "/audio/audio"
AUDIO_INFO_TOPIC = "/audio/audio_info"
TORQUE_NAMES = [f"iiwa_joint_{i}" for i in range(1, 8)]


def sequence_name(bag_path: Column) -> Column:
    return F.concat(F.lit("mml_"), file_stem(bag_path))


def messages(bag_messages: DataFrame) -> DataFrame:
    """Bag messages with normalized topic, ``sequence_name`` and ``msg_index``."""
    return (
        bag_messages.withColumn("raw_topic", F.col("topic"))
        .withColumn("topic", normalize_topic(F.col("raw_topic")))
        .withColumn("sequence_name", sequence_name(F.col("bag_path")))
        .withColumn("msg_index", F.col("idx"))
    )


def normalize_topic_names(bag_messages: DataFrame) -> DataFrame:
    """Distinct raw topic names with their normalized form or an error."""
    raw = bag_messages.select(F.col("topic").alias("raw_topic")).distinct()
    return raw.select("raw_topic", normalize_topic(F.col("raw_topic")).alias("topic"), topic_error(F.col("raw_topic")).alias("error"))


def _requested(spark_df: DataFrame) -> DataFrame:
    return spark_df.sparkSession.createDataFrame([(t,) for t in REQUESTED_TOPICS], "topic string")


def resolve_topics(bag_messages: DataFrame) -> DataFrame:
    """Per bag and requested topic: present, message count, and whether the bag is skipped."""
    msgs = messages(bag_messages)
    counts = msgs.where(F.col("topic").isin(REQUESTED_TOPICS)).groupBy("bag_path", "topic").agg(
        F.count(F.lit(1)).alias("message_count")
    )
    bags = msgs.select("bag_path").distinct()
    grid = bags.select("bag_path", F.explode(F.array(*[F.lit(t) for t in REQUESTED_TOPICS])).alias("topic"))
    rows = grid.join(counts, ["bag_path", "topic"], "left").select(
        "bag_path",
        "topic",
        F.col("message_count").isNotNull().alias("present"),
        F.coalesce("message_count", F.lit(0)).cast("long").alias("message_count"),
    )
    any_present = rows.groupBy("bag_path").agg(F.bool_or("present").alias("any_present"))
    return rows.join(any_present, "bag_path").select(
        "bag_path", "topic", "present", "message_count", (~F.col("any_present")).alias("skip_bag")
    )


def route(topic: Column, msgtype: Column) -> Column:
    """Target type: the topic override, else the message-type default, else null."""
    override = F.create_map(*[x for k, v in TOPIC_OVERRIDES.items() for x in (F.lit(k), F.lit(v))])
    default = F.create_map(*[x for k, v in TYPE_DEFAULTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(override[topic], default[msgtype])


def route_adapters(bag_messages: DataFrame) -> DataFrame:
    """Target type of each (requested topic, message type) pair found in the bags."""
    msgs = messages(bag_messages).where(F.col("topic").isin(REQUESTED_TOPICS))
    pairs = msgs.select("topic", "msgtype").distinct()
    return pairs.select("topic", "msgtype", route(F.col("topic"), F.col("msgtype")).alias("ontology"))


def _base(msgs: DataFrame) -> list[Column]:
    return [F.col("sequence_name"), F.col("msg_index"), F.col("timestamp_ns")]


def audio(msgs: DataFrame) -> DataFrame:
    """Audio data and audio-info messages; info needs every key and a known coding format."""
    info_keys = F.from_json(F.col("payload"), "map<string,string>")
    info = F.from_json(
        F.col("payload"),
        "struct<channels:string,sample_rate:string,sample_format:string,bitrate:string,coding_format:string>",
    )
    fmt = F.lower(info["coding_format"])
    has_keys = F.coalesce(
        F.map_contains_key(info_keys, "channels")
        & F.map_contains_key(info_keys, "sample_rate")
        & F.map_contains_key(info_keys, "sample_format")
        & F.map_contains_key(info_keys, "coding_format")
        & info["channels"].isNotNull()
        & info["sample_rate"].isNotNull()
        & info["sample_format"].isNotNull()
        & info["coding_format"].isNotNull(),
        F.lit(False),
    )
    known = F.coalesce(fmt.isin(AUDIO_CODING_FORMATS), F.lit(False))
    is_info = F.col("topic") == AUDIO_INFO_TOPIC
    err = F.when(is_info & ~has_keys, F.lit("missing key")).when(is_info & ~known, F.lit("unknown coding format"))
    ok = is_info & has_keys & known
    return msgs.where(F.col("topic").isin(AUDIO_DATA_TOPIC, AUDIO_INFO_TOPIC)).select(
        "sequence_name",
        "topic",
        "msg_index",
        "timestamp_ns",
        F.when(F.col("topic") == AUDIO_DATA_TOPIC, F.col("blob")).alias("data"),
        F.when(ok, info["channels"].try_cast("smallint")).alias("channels"),
        F.when(ok, info["sample_rate"].try_cast("long")).alias("sample_rate"),
        F.when(ok, info["sample_format"]).alias("sample_format"),
        F.when(ok, info["bitrate"].try_cast("long")).alias("bitrate"),
        F.when(ok, fmt).alias("coding_format"),
        err.alias("error"),
    )


def _data_array(msgs: DataFrame) -> Column:
    return F.from_json(F.col("payload"), "struct<data:array<double>>")["data"]


def joint_torque_command(msgs: DataFrame) -> DataFrame:
    """Arm torque commands: exactly seven torques named iiwa_joint_1..7, else ``bad_length``."""
    data = _data_array(msgs)
    ok = F.coalesce(F.size(data) == 7, F.lit(False))
    return msgs.where(F.col("topic") == TORQUE_TOPIC).select(
        *_base(msgs),
        F.when(ok, F.array(*[F.lit(n) for n in TORQUE_NAMES])).alias("names"),
        F.when(ok, data).alias("torques"),
        F.when(~ok, F.lit("bad_length")).alias("error"),
    )


def tekscan_sensor(msgs: DataFrame) -> DataFrame:
    """Tactile frames as flat pressure arrays with unknown grid size; null data is an error."""
    data = _data_array(msgs)
    return msgs.where(F.col("topic") == TACTILE_TOPIC).select(
        *_base(msgs),
        data.alias("values"),
        F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("cols"),
        F.when(data.isNull(), F.lit("null data")).alias("error"),
    )


_STANDARD_SCHEMA = (
    "struct<name:array<string>, position:array<double>, velocity:array<double>, effort:array<double>, "
    "pose:struct<position:struct<x:double,y:double,z:double>, orientation:struct<x:double,y:double,z:double,w:double>>, "
    "data:string>"
)


def standard_messages(msgs: DataFrame) -> DataFrame:
    """Joint states, end-effector pose and trial text into the shared joint, pose and string types."""
    p = F.from_json(F.col("payload"), _STANDARD_SCHEMA)
    t = F.col("topic")
    js = t.isin(JOINT_STATE_TOPICS)
    return msgs.where(t.isin(*JOINT_STATE_TOPICS, POSE_TOPIC, TEXT_TOPIC)).select(
        "sequence_name",
        "topic",
        "msg_index",
        "timestamp_ns",
        F.when(js, p["name"]).alias("names"),
        F.when(js, p["position"]).alias("positions"),
        F.when(js, p["velocity"]).alias("velocities"),
        F.when(js, p["effort"]).alias("efforts"),
        F.when(t == POSE_TOPIC, p["pose"]["position"]).alias("position"),
        F.when(t == POSE_TOPIC, p["pose"]["orientation"]).alias("orientation"),
        F.when(t == TEXT_TOPIC, p["data"]).alias("text"),
    )


def tactile_grid(msgs: DataFrame, cols: int = 8) -> DataFrame:
    """Tactile frames reshaped to (row, col) cells when their length is a multiple of ``cols``."""
    data = _data_array(msgs)
    return (
        msgs.where(F.col("topic") == TACTILE_TOPIC)
        .select("sequence_name", "msg_index", data.alias("v"))
        .where(F.col("v").isNotNull() & (F.size("v") > 0) & (F.size("v") % cols == 0))
        .select("sequence_name", "msg_index", F.posexplode("v").alias("p", "pressure"))
        .select(
            "sequence_name",
            "msg_index",
            F.expr(f"p div {cols}").cast("int").alias("row"),
            (F.col("p") % cols).cast("int").alias("col"),
            "pressure",
        )
    )


def topic_rate_quantiles(msgs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Inter-message gaps per normalized topic: exact count, approximate p50, p90 and p99.

    A message follows the one before it in ``idx``, also across missing positions.
    Topics are cut into blocks of positions, and the last time of a block is
    carried to the next, so no topic is sorted in one task.  Quantiles have a
    relative rank error of ``1 / accuracy``.
    """
    topic = ["bag_path", "topic"]
    m = msgs.select(*topic, "idx", "timestamp_ns", F.floor(F.col("idx") / DEFAULT_BLOCK).alias("block"))
    ends = m.groupBy(*topic, "block").agg(F.max(F.struct("idx", "timestamp_ns"))["timestamp_ns"].alias("end_ns"))
    ends = ends.withColumn("carried_ns", F.lag("end_ns").over(Window.partitionBy(*topic).orderBy("block")))
    before = F.lag("timestamp_ns").over(Window.partitionBy(*topic, "block").orderBy("idx", "timestamp_ns"))
    gap = F.col("timestamp_ns") - F.coalesce("before_ns", "carried_ns")
    gaps = m.withColumn("before_ns", before).join(ends, [*topic, "block"]).select("topic", gap.alias("gap")).where("gap is not null")
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("topic").agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("q")).select(
        "topic",
        "n_gaps",
        F.col("q")[0].cast("long").alias("p50_ns"),
        F.col("q")[1].cast("long").alias("p90_ns"),
        F.col("q")[2].cast("long").alias("p99_ns"),
    )
