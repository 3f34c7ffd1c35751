"""Step-table recordings: Parquet files of step rows, several episodes per file, plus MP4 videos.

A sequence is one ``episode_index`` inside one data file, named
``droid_<file stem>_ep<episode>``.  Every step row becomes one message on each
of 17 table topics, and the three camera topics take frames of the matching
videos.

All normalizers fan one wide step row out to several typed topics with
``inline(array(struct(...)))``: one scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorlake.functions.geometry import euler_to_quaternion, vec3
from sensorlake.functions.names import file_name, file_stem, parent_dir
from sensorlake.functions.time import seconds_to_ns
from sensorlake.operators.ordering import position_in_group

DATASET_ID = "droid"
SEQUENCE_KEYS = ["source_path", "episode_index"]

# Joint names of the 7-joint arm.
JOINT_NAMES = [f"joint_{i}" for i in range(1, 8)]

# Camera keys; each is also a path component of its videos.
CAMERAS = [
    "observation.images.wrist_left",
    "observation.images.exterior_1_left",
    "observation.images.exterior_2_left",
]

# Six-value pose topics (xyz plus extrinsic xyz Euler radians); the column is the
# topic without its leading slash, with '_' for '/'.
POSE_TOPICS = [
    "/observation/state/cartesian_position",
    "/action/cartesian_position",
    "/camera_extrinsics/wrist_left",
    "/camera_extrinsics/exterior_1_left",
    "/camera_extrinsics/exterior_2_left",
]
VELOCITY_TOPIC = "/action/cartesian_velocity"
JOINT_TOPICS = {
    "/observation/state/joint_position": ("observation_state_joint_position", None),
    "/action/joint_position": ("action_joint_position", "action_joint_velocity"),
}
END_EFFECTOR_TOPICS = {
    "/observation/state/gripper_position": ("observation_state_gripper_position", None),
    "/action/gripper": ("action_gripper_position", "action_gripper_velocity"),
}
BOOLEAN_TOPICS = {"/step/is_first": "is_first", "/step/is_last": "is_last", "/step/is_terminal": "is_terminal"}
FLOAT64_TOPICS = {"/step/reward": "reward", "/step/discount": "discount"}
INT64_TOPICS = {"/step/task_index": "task_index", "/step/frame_index": "frame_index"}

# Topic -> ontology for the 17 table topics and the 3 camera topics.
TOPIC_ONTOLOGY: dict[str, str] = {
    **{t: "RobotJoint" for t in JOINT_TOPICS},
    **{t: "Boolean" for t in BOOLEAN_TOPICS},
    **{t: "Floating64" for t in FLOAT64_TOPICS},
    **{t: "Integer64" for t in INT64_TOPICS},
    **{t: "Pose" for t in POSE_TOPICS},
    **{t: "EndEffector" for t in END_EFFECTOR_TOPICS},
    VELOCITY_TOPIC: "Velocity",
    **{"/" + c.replace(".", "/"): "CompressedImage" for c in CAMERAS},
}
TABLE_TOPICS = [t for t, o in TOPIC_ONTOLOGY.items() if o != "CompressedImage"]

# The column without which a table topic has no source.
SOURCE_COLUMN: dict[str, str] = {
    **{t: columns[0] for t, columns in (JOINT_TOPICS | END_EFFECTOR_TOPICS).items()},
    **BOOLEAN_TOPICS,
    **FLOAT64_TOPICS,
    **INT64_TOPICS,
    **{t: t.lstrip("/").replace("/", "_") for t in [*POSE_TOPICS, VELOCITY_TOPIC]},
}

# Per-episode descriptive columns, taken from the episode's first row.
METADATA_COLUMNS = [
    "language_instruction",
    "language_instruction_2",
    "language_instruction_3",
    "task_category",
    "building",
    "collector_id",
    "date",
]


def pose_column(topic: str) -> str:
    return topic.lstrip("/").replace("/", "_")


def is_data_file(path: Column) -> Column:
    """A step-table data file: no path component named ``meta``, name not starting ``._``."""
    return ~F.array_contains(F.split(path, "/"), "meta") & ~file_name(path).startswith("._")


def sequence_name(path: Column, episode: Column) -> Column:
    return F.concat(F.lit("droid_"), file_stem(path), F.lit("_ep"), episode.cast("string"))


def sequence_rows(steps: DataFrame) -> DataFrame:
    """Step rows that belong to a sequence (data file, non-null episode), with ``sequence_name``."""
    return steps.where(is_data_file(F.col("source_path")) & F.col("episode_index").isNotNull()).withColumn(
        "sequence_name", sequence_name(F.col("source_path"), F.col("episode_index"))
    )


def quarantined_rows(steps: DataFrame) -> DataFrame:
    """Rejects for step rows of data files that cannot belong to any sequence (null ``episode_index``)."""
    return steps.where(is_data_file(F.col("source_path")) & F.col("episode_index").isNull()).select(
        F.lit(None).cast("string").alias("sequence_name"),
        F.lit(None).cast("string").alias("topic"),
        F.col("row_index").alias("msg_index"),
        "source_path",
        F.lit("null episode_index").alias("error"),
    )


def staged_steps(steps: DataFrame) -> DataFrame:
    """Sequence rows with ``msg_index`` (0-based rank by ``row_index``) and ``timestamp_ns``.

    Repeated rows are kept and get consecutive positions.  The rank is computed
    block-wise, so one very long episode is not sorted in a single task.
    """
    rows = sequence_rows(steps).withColumn("timestamp_ns", seconds_to_ns(F.col("timestamp")))
    return position_in_group(rows, SEQUENCE_KEYS, "row_index", out="msg_index")


def episode_heads(steps: DataFrame) -> DataFrame:
    """The steps of data files brought down to one row for each (file, episode), with the number of its ``rows``.

    Metadata are those of the first row, ``row_index`` and ``index`` the lowest.  Rows without an episode make one row
    for each file.  :func:`episode_metadata` and :func:`first_frames` find the same in the heads as in all steps.
    """
    head = F.min_by(F.struct(*METADATA_COLUMNS, "is_episode_successful"), "row_index").alias("head")
    lowest = [F.min(c).alias(c) for c in ("row_index", "index")]
    heads = steps.where(is_data_file(F.col("source_path"))).groupBy(*SEQUENCE_KEYS).agg(F.count(F.lit(1)).alias("rows"), *lowest, head)
    return heads.select("*", "head.*").drop("head")


def discover_episodes(steps: DataFrame, rows: Column | None = None) -> DataFrame:
    """Distinct (file, episode) pairs with their step-row counts, repeated rows included.

    ``rows`` counts them if ``steps`` are :func:`episode_heads`.
    """
    rows = rows if rows is not None else F.count(F.lit(1))
    return (
        sequence_rows(steps)
        .groupBy("source_path", "episode_index")
        .agg(F.first("sequence_name").alias("sequence_name"), rows.alias("rows"))
    )


def project_episode(staged: DataFrame) -> DataFrame:
    """Episode step rows in file order with the nanosecond clock; nulls stay null."""
    return staged.select(
        "sequence_name",
        "msg_index",
        "row_index",
        "timestamp_ns",
        F.col("reward").cast("double").alias("reward"),
        F.col("discount").cast("double").alias("discount"),
        F.col("task_index").cast("long").alias("task_index"),
        F.col("frame_index").cast("long").alias("frame_index"),
    )


def _message_cols() -> list[Column]:
    return [F.col("sequence_name"), F.col("msg_index"), F.col("timestamp_ns")]


def _fan_out(staged: DataFrame, entries: list[Column]) -> DataFrame:
    """One output row per (input row, entry); each entry is a struct with a ``topic`` field."""
    return staged.select(*_message_cols(), F.inline(F.array(*entries))).select(
        "sequence_name", "topic", "msg_index", "timestamp_ns", *[c for c in ["data", "malformed"]]
    )


def _empty_if_null(c: Column) -> Column:
    return F.coalesce(c.cast("array<double>"), F.array().cast("array<double>"))


def _zeros(n: Column) -> Column:
    return F.array_repeat(F.lit(0.0), n)


def joint_state_messages(staged: DataFrame) -> DataFrame:
    """Joint positions to ``RobotJoint``.

    Null arrays become empty; the 7 names are set unless positions are empty;
    empty velocities become zeros of the positions' length; efforts are zeros.
    """
    entries = []
    for topic, (pos_col, vel_col) in JOINT_TOPICS.items():
        pos = _empty_if_null(F.col(pos_col))
        n = F.size(pos)
        vel = _empty_if_null(F.col(vel_col)) if vel_col else F.array().cast("array<double>")
        data = F.struct(
            F.when(n > 0, F.array(*[F.lit(j) for j in JOINT_NAMES])).otherwise(F.array().cast("array<string>")).alias("names"),
            pos.alias("positions"),
            F.when(F.size(vel) == 0, _zeros(n)).otherwise(vel).alias("velocities"),
            _zeros(n).alias("efforts"),
        )
        entries.append(F.struct(F.lit(topic).alias("topic"), data.alias("data"), F.lit(False).alias("malformed")))
    return _fan_out(staged, entries)


def _six(col: str) -> tuple[Column, Column]:
    """The value when it has exactly six entries, else six zeros; plus the malformed flag."""
    v = F.col(col).cast("array<double>")
    ok = F.coalesce(F.size(v) == 6, F.lit(False))
    return F.when(ok, v).otherwise(F.array_repeat(F.lit(0.0), 6)), ~ok


def pose_messages(staged: DataFrame) -> DataFrame:
    """Six-value poses (xyz, extrinsic xyz Euler radians) to ``Pose`` with a quaternion.

    A null value or one of another length becomes the identity pose and is
    flagged ``malformed``.  The checked six values of each topic are projected
    once, so the quaternion formula reads plain columns.
    """
    prepared = []
    for i, topic in enumerate(POSE_TOPICS):
        v, bad = _six(pose_column(topic))
        prepared += [v.alias(f"_v{i}"), bad.alias(f"_bad{i}")]
    wide = staged.select(*_message_cols(), *prepared)
    entries = []
    for i, topic in enumerate(POSE_TOPICS):
        v = F.col(f"_v{i}")
        data = F.struct(
            vec3(v[0], v[1], v[2]).alias("position"),
            euler_to_quaternion(v[3], v[4], v[5]).alias("orientation"),
        )
        entries.append(F.struct(F.lit(topic).alias("topic"), data.alias("data"), F.col(f"_bad{i}").alias("malformed")))
    return _fan_out(wide, entries)


def velocity_messages(staged: DataFrame) -> DataFrame:
    """Six-value commanded velocity to ``Velocity``; malformed input becomes zeros."""
    v, bad = _six("action_cartesian_velocity")
    data = F.struct(vec3(v[0], v[1], v[2]).alias("linear"), vec3(v[3], v[4], v[5]).alias("angular"))
    entry = F.struct(F.lit(VELOCITY_TOPIC).alias("topic"), data.alias("data"), bad.alias("malformed"))
    return _fan_out(staged, [entry])


def _as_array(staged: DataFrame, col: str) -> Column:
    """A gripper value as an array: arrays pass through, a scalar (null too) becomes one element."""
    if isinstance(staged.schema[col].dataType, ArrayType):
        return F.col(col).cast("array<double>")
    return F.array(F.col(col).cast("double"))


def end_effector_messages(staged: DataFrame) -> DataFrame:
    """Gripper position (and commanded velocity) to ``EndEffector``.

    Without a velocity source velocities are ``[0.0]``; efforts are zeros of the
    positions' length.
    """
    entries = []
    for topic, (pos_col, vel_col) in END_EFFECTOR_TOPICS.items():
        pos = _as_array(staged, pos_col)
        vel = _as_array(staged, vel_col) if vel_col else F.array(F.lit(0.0))
        data = F.struct(
            _zeros(F.coalesce(F.size(pos), F.lit(0))).alias("efforts"),
            pos.alias("positions"),
            vel.alias("velocities"),
        )
        entries.append(F.struct(F.lit(topic).alias("topic"), data.alias("data"), F.lit(False).alias("malformed")))
    return _fan_out(staged, entries)


def scalar_messages(staged: DataFrame) -> DataFrame:
    """Flags and counters as one row per (step, topic) with typed value columns.

    Booleans: null becomes false (flagged malformed).  Floats and integers: null stays null.
    """
    null_b, null_d, null_l = (F.lit(None).cast(t) for t in ("boolean", "double", "long"))
    entries = []
    for topic, col in BOOLEAN_TOPICS.items():
        entries.append(
            F.struct(
                F.lit(topic).alias("topic"),
                F.coalesce(F.col(col).cast("boolean"), F.lit(False)).alias("bool_value"),
                null_d.alias("double_value"),
                null_l.alias("long_value"),
                F.col(col).isNull().alias("malformed"),
            )
        )
    for topic, col in FLOAT64_TOPICS.items():
        entries.append(
            F.struct(
                F.lit(topic).alias("topic"),
                null_b.alias("bool_value"),
                F.col(col).cast("double").alias("double_value"),
                null_l.alias("long_value"),
                F.lit(False).alias("malformed"),
            )
        )
    for topic, col in INT64_TOPICS.items():
        entries.append(
            F.struct(
                F.lit(topic).alias("topic"),
                null_b.alias("bool_value"),
                null_d.alias("double_value"),
                F.col(col).try_cast("long").alias("long_value"),
                F.lit(False).alias("malformed"),
            )
        )
    return staged.select(*_message_cols(), F.inline(F.array(*entries)))


def scalar_as_typed(scalars: DataFrame) -> dict[str, DataFrame]:
    """Split scalar rows into ``Boolean``, ``Floating64`` and ``Integer64`` messages."""
    base = ["sequence_name", "topic", "msg_index", "timestamp_ns"]
    out = {}
    for onto, topics, col in (
        ("Boolean", BOOLEAN_TOPICS, "bool_value"),
        ("Floating64", FLOAT64_TOPICS, "double_value"),
        ("Integer64", INT64_TOPICS, "long_value"),
    ):
        out[onto] = scalars.where(F.col("topic").isin(list(topics))).select(
            *base, F.struct(F.col(col).alias("data")).alias("data"), "malformed"
        )
    return out


def episode_metadata(steps: DataFrame) -> DataFrame:
    """Descriptive metadata of each episode from its first row (lowest ``row_index``).

    ``min_by`` is a partial aggregate, so even a huge episode is reduced
    map-side before the shuffle.
    """
    rows = sequence_rows(steps)
    first = F.min_by(
        F.struct(*[F.col(c) for c in METADATA_COLUMNS], F.col("is_episode_successful")), F.col("row_index")
    ).alias("m")
    return rows.groupBy("source_path", "episode_index").agg(F.first("sequence_name").alias("sequence_name"), first).select(
        "sequence_name",
        "source_path",
        "episode_index",
        *[F.col(f"m.{c}").alias(c) for c in METADATA_COLUMNS],
        F.coalesce(F.col("m.is_episode_successful"), F.lit(False)).alias("is_episode_successful"),
    )


def with_videos(files: DataFrame, frames: DataFrame) -> DataFrame:
    """Rows of ``files`` for each ``camera``, with the ``video_path`` of their data file ``source_path``, null if it has none.

    A video is ``<stem>.mp4`` under ``<root>/videos/``, where ``root`` is three levels above
    the data file, and has the camera key as a path component.  A video in the data file's
    chunk directory wins, else the first in path order.  Both choices are equi-joins against
    pre-aggregated video tables, so no data file is paired with every video.
    """
    wanted = files.select(
        *files.columns,
        parent_dir(F.col("source_path"), 3).alias("root"),
        file_name(parent_dir(F.col("source_path"), 1)).alias("chunk"),
        F.concat(file_stem(F.col("source_path")), F.lit(".mp4")).alias("name"),
        F.explode(F.array(*[F.lit(c) for c in CAMERAS])).alias("camera"),
    )
    comps = F.split(F.col("video_path"), "/")
    videos = (
        frames.select("video_path")
        .distinct()
        .where(F.col("video_path").contains("/videos/"))
        .select(
            "video_path",
            F.regexp_extract("video_path", r"^(.*?)/videos/", 1).alias("root"),
            file_name(F.col("video_path")).alias("name"),
            comps.alias("comps"),
            F.explode(F.filter(F.array(*[F.lit(c) for c in CAMERAS]), lambda c: F.array_contains(comps, c))).alias("camera"),
        )
    )
    first_video = videos.groupBy("root", "camera", "name").agg(F.min("video_path").alias("first_video"))
    same_chunk = (
        videos.select("root", "camera", "name", "video_path", F.explode(F.array_distinct("comps")).alias("chunk"))
        .groupBy("root", "camera", "name", "chunk")
        .agg(F.min("video_path").alias("chunk_video"))
    )
    return (
        wanted.join(same_chunk, ["root", "camera", "name", "chunk"], "left")
        .join(first_video, ["root", "camera", "name"], "left")
        .select(*files.columns, "camera", F.coalesce("chunk_video", "first_video").alias("video_path"))
    )


def match_videos(steps: DataFrame, frames: DataFrame) -> DataFrame:
    """The video of each data file and camera, null if there is none."""
    return with_videos(steps.select("source_path").where(is_data_file(F.col("source_path"))).distinct(), frames)


def first_frames(steps: DataFrame) -> DataFrame:
    """The video frame each episode begins with (``first_frame``), counted from the lowest ``index`` of its data file."""
    rows = steps.where(is_data_file(F.col("source_path")))
    starts = rows.groupBy(*SEQUENCE_KEYS).agg(F.min("index").alias("start"))
    in_file = F.col("start") - F.min("start").over(Window.partitionBy("source_path"))
    return starts.select(*SEQUENCE_KEYS, in_file.alias("first_frame")).where("episode_index is not null")


def align_episode_frames(steps: DataFrame, frames: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Camera messages: step k of an episode takes frame ``first_frame + k`` of its video.

    Steps beyond the end of the video get no frame.  ``staged`` restricts the episodes
    aligned (default: all of ``steps``) and holds all their rows.  Videos are matched per
    episode, in a small table, and the images are joined once, by video and frame number, so
    no single video lands in one task.
    """
    staged = staged if staged is not None else staged_steps(steps)
    videos = with_videos(first_frames(steps), frames).where("video_path is not null")
    wanted = (
        staged.select(*SEQUENCE_KEYS, "sequence_name", "msg_index", "timestamp_ns")
        .join(videos, SEQUENCE_KEYS)
        .withColumn("frame_idx", F.col("first_frame") + F.col("msg_index"))
    )
    images = frames.select("video_path", "frame_idx", "image")
    return wanted.join(images, ["video_path", "frame_idx"]).select(
        "sequence_name",
        F.col("camera"),
        "msg_index",
        "frame_idx",
        "timestamp_ns",
        "image",
        F.lit("jpeg").alias("format"),
    )


def camera_messages(aligned: DataFrame) -> DataFrame:
    """Aligned frames as ``CompressedImage`` messages on ``/observation/images/<camera>``."""
    return aligned.select(
        "sequence_name",
        F.concat(F.lit("/"), F.regexp_replace("camera", r"\.", "/")).alias("topic"),
        "msg_index",
        "timestamp_ns",
        F.struct(F.col("image").alias("data"), F.col("format")).alias("data"),
        F.lit(False).alias("malformed"),
    )


# Widths of the checked array columns of a step row.
CHECKED_WIDTHS = {
    "observation_state_joint_position": 7,
    "action_joint_position": 7,
    "action_joint_velocity": 7,
    "observation_state_cartesian_position": 6,
    "action_cartesian_position": 6,
    "action_cartesian_velocity": 6,
    "camera_extrinsics_wrist_left": 6,
    "camera_extrinsics_exterior_1_left": 6,
    "camera_extrinsics_exterior_2_left": 6,
}


def validate_step_schema(steps: DataFrame) -> DataFrame:
    """Defect counts per (file, column, defect): ``null`` values and ``bad_length`` arrays.

    Each row emits at most one small struct per checked column, which is then
    counted with a map-side partial aggregate.
    """
    checks = []
    for col, width in CHECKED_WIDTHS.items():
        defect = F.when(F.col(col).isNull(), F.lit("null")).when(F.size(col) != width, F.lit("bad_length"))
        checks.append(F.struct(F.lit(col).alias("column_name"), defect.alias("defect")))
    for col in ("timestamp", "episode_index"):
        checks.append(F.struct(F.lit(col).alias("column_name"), F.when(F.col(col).isNull(), F.lit("null")).alias("defect")))
    return (
        steps.select("source_path", F.inline(F.array(*checks)))
        .where(F.col("defect").isNotNull())
        .groupBy("source_path", "column_name", "defect")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def audit_malformed_values(steps: DataFrame) -> DataFrame:
    """Silently repaired values per table topic: malformed poses and velocities, null flags."""
    rows = sequence_rows(steps)
    flags = []
    for topic in TABLE_TOPICS:
        if topic in POSE_TOPICS:
            bad = ~F.coalesce(F.size(pose_column(topic)) == 6, F.lit(False))
        elif topic == VELOCITY_TOPIC:
            bad = ~F.coalesce(F.size("action_cartesian_velocity") == 6, F.lit(False))
        elif topic in BOOLEAN_TOPICS:
            bad = F.col(BOOLEAN_TOPICS[topic]).isNull()
        else:
            bad = F.lit(False)
        flags.append(F.struct(F.lit(topic).alias("topic"), bad.cast("long").alias("bad")))
    return (
        rows.select(F.inline(F.array(*flags)))
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("bad").alias("malformed"))
        .select(F.lit(DATASET_ID).alias("dataset_id"), "topic", "messages", "malformed")
    )


def episode_success_by_task(steps: DataFrame) -> DataFrame:
    """Episodes, successes, success rate and mean length per task category and building."""
    meta = episode_metadata(steps)
    counts = discover_episodes(steps).select(*SEQUENCE_KEYS, "rows")
    return (
        meta.join(counts, SEQUENCE_KEYS)
        .groupBy("task_category", "building")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.count_if(F.col("is_episode_successful")).alias("successful"),
            F.avg("rows").alias("mean_steps"),
        )
        .select(
            "task_category",
            "building",
            "episodes",
            "successful",
            (F.col("successful") / F.col("episodes")).alias("success_rate"),
            "mean_steps",
        )
    )


def approx_distinct_instructions(steps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Episodes (exact) and approximate distinct instructions (HyperLogLog++) per task category.

    Each episode contributes its first-row category and instruction.
    """
    return (
        episode_metadata(steps)
        .groupBy("task_category")
        .agg(
            F.count(F.lit(1)).alias("episodes"),
            F.approx_count_distinct("language_instruction", rsd).alias("distinct_instructions"),
        )
    )
