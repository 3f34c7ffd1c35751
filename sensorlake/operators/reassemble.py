"""HDF5 recordings: robot-state arrays, event camera, audio, grasp segments and cameras.

A sequence is one ``.h5`` file, named ``reassemble_<stem>``.  Each of its 15
declared topics reads named arrays and a clock of that file:

* six robot topics pair clock position ``i`` with row ``i`` of each field array
  (by position, not time), and a topic stops at its first bad record;
* ``events`` groups camera events into 33 ms windows anchored at the first event;
* three audio topics cut the sample stream into byte-bounded chunks timed by
  the matching camera clock;
* ``grasp_failure_label`` turns two-level segments into boundary messages;
* four camera topics carry decoded frames timed by their clocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geometry import quaternion, vec3
from sensorlake.functions.names import file_name, file_stem
from sensorlake.functions.time import seconds_to_ns, seconds_to_ns_rounded
from sensorlake.operators.ordering import running_sum_in_group
from sensorlake.operators.timeseries import DEFAULT_BUCKET_NS, asof_backward, interval_lookup

DATASET_ID = "reassemble"

# Robot topics: (clock, field arrays, fixed width of every field or None for any width).
ROBOT_TOPICS: dict[str, tuple[str, list[str], int | None]] = {
    "joint_state": (
        "joint_positions",
        ["robot_state/joint_positions", "robot_state/joint_velocities", "robot_state/joint_efforts"],
        7,
    ),
    "pose": ("pose", ["robot_state/pose"], 7),
    "velocity": ("velocity", ["robot_state/velocity"], 6),
    "compensated_base_force_torque": (
        "compensated_base_force",
        ["robot_state/compensated_base_force", "robot_state/compensated_base_torque"],
        3,
    ),
    "measured_force_torque": ("measured_force", ["robot_state/measured_force", "robot_state/measured_torque"], 3),
    "end_effector": (
        "gripper_efforts",
        ["robot_state/gripper_efforts", "robot_state/gripper_positions", "robot_state/gripper_velocities"],
        None,
    ),
}
ROBOT_ONTOLOGY = {
    "joint_state": "RobotJoint",
    "pose": "Pose",
    "velocity": "Velocity",
    "compensated_base_force_torque": "ForceTorque",
    "measured_force_torque": "ForceTorque",
    "end_effector": "EndEffector",
}
JOINT_NAMES = [f"joint_{i}" for i in range(1, 8)]
CAMERAS = ["capture_node-camera-image", "hama1", "hama2", "hand"]
# Audio topic -> the camera whose clock times it.
AUDIO_TOPICS = {"hama1_audio": "hama1", "hama2_audio": "hama2", "hand_audio": "hand"}
SEGMENT_TOPIC = "grasp_failure_label"
EVENTS_TOPIC = "events"

# Event-camera sensor size and window width.
SENSOR_WIDTH = 346
SENSOR_HEIGHT = 260
WINDOW_NS = 33_000_000
# Upper bound of one audio chunk's raw sample bytes (10 MiB).
MAX_CHUNK_BYTES = 10 * 1024 * 1024

# The 15 declared topics in declaration order, with ontology and required sources.
DECLARED_TOPICS: list[tuple[str, str, list[str]]] = [
    ("capture_node-camera-image", "CompressedImage", ["timestamps/capture_node-camera-image"]),
    (EVENTS_TOPIC, "EventCamera", ["events", "timestamps/events"]),
    ("hama1", "CompressedImage", ["timestamps/hama1"]),
    ("hama1_audio", "AudioDataStamped", ["hama1_audio", "timestamps/hama1"]),
    ("hama2", "CompressedImage", ["timestamps/hama2"]),
    ("hama2_audio", "AudioDataStamped", ["hama2_audio", "timestamps/hama2"]),
    ("hand", "CompressedImage", ["timestamps/hand"]),
    ("hand_audio", "AudioDataStamped", ["hand_audio", "timestamps/hand"]),
    *[
        (f"robot_state/{t}", ROBOT_ONTOLOGY[t], [f"timestamps/{clock}", *fields])
        for t, (clock, fields, _) in ROBOT_TOPICS.items()
    ],
    (SEGMENT_TOPIC, "SegmentInfo", ["segments_info"]),
]
TOPIC_ONTOLOGY = {t: o for t, o, _ in DECLARED_TOPICS}


def sequence_name(source_file: Column) -> Column:
    return F.concat(F.lit("reassemble_"), file_stem(source_file))


def _topic_fields(spark_df: DataFrame) -> DataFrame:
    """Static (topic, clock, array_path, field, width) rows of the robot topics."""
    rows = [
        (t, clock, path, path.split("/")[-1], width)
        for t, (clock, fields, width) in ROBOT_TOPICS.items()
        for path in fields
    ]
    return spark_df.sparkSession.createDataFrame(rows, "topic string, clock string, array_path string, field string, width int")


#: Rows of an array whose presence is kept in one number.
STRETCH = 32


def clock_spans(clocks: DataFrame) -> DataFrame:
    """How many ``samples`` each clock has, with its ``first`` and ``last`` second."""
    ends = [F.min("seconds").alias("first"), F.max("seconds").alias("last")]
    return clocks.groupBy("source_file", "clock").agg(F.count(F.lit(1)).alias("samples"), *ends)


def first_bad_rows(clocks: DataFrame, arrays: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Per (file, robot topic) with a clock: the first missing field row and the first bad-width row.

    ``spans`` holds the :func:`clock_spans` if they are known already.

    A field's first missing row is the smallest position ``i >= 0`` it lacks.  One pass over the arrays marks the
    positions of each stretch of ``STRETCH`` rows as bits of a number; only these numbers are put in order.
    """
    fields = F.broadcast(_topic_fields(arrays))
    idx, width = F.col("idx"), F.col("width")
    bad = width.isNotNull() & ~F.coalesce(F.size("values") == width, F.lit(False))
    stretches = (
        arrays.where(idx >= 0)
        .join(fields.select("array_path", "width").distinct(), "array_path")
        .groupBy("source_file", "array_path", F.floor(idx / STRETCH).alias("stretch"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(idx % {STRETCH} as int)))").alias("there"), F.min(F.when(bad, idx)).alias("bad_width"))
    )
    order = Window.partitionBy("source_file", "array_path").orderBy("stretch")
    expected = F.row_number().over(order) - 1
    first_zero = F.bit_count(F.bitwise_not("there").bitwiseAND(F.col("there") + 1) - 1)
    gap = F.when(F.col("stretch") != F.col("expected"), F.col("expected") * STRETCH).when(
        F.col("there") != (1 << STRETCH) - 1, F.col("stretch") * STRETCH + first_zero
    )
    ends = (
        stretches.withColumn("expected", expected)
        .groupBy("source_file", "array_path")
        .agg(F.least(F.min(gap), F.count("*") * STRETCH).alias("missing"), F.min("bad_width").alias("bad_width"))
    )
    spans = spans if spans is not None else clock_spans(clocks)
    files_with_clock = (
        spans.select("source_file", "clock", F.col("samples").alias("clock_len"))
        .join(fields.select("topic", "clock").distinct(), "clock")
    )
    per_field = (
        files_with_clock.join(fields.select("topic", "array_path"), "topic")
        .join(ends, ["source_file", "array_path"], "left")
        .withColumn("missing", F.coalesce("missing", F.lit(0)))
    )
    return per_field.groupBy("source_file", "topic", "clock", "clock_len").agg(
        F.min("missing").alias("first_missing"), F.min("bad_width").alias("first_bad_width")
    )


def topic_cuts(bad: DataFrame) -> DataFrame:
    """Where each robot topic of :func:`first_bad_rows` stops (``cut``, null if it doesn't) and why (``error``)."""
    within = lambda c: F.when(F.col(c) < F.col("clock_len"), F.col(c))
    missing, width = within("first_missing"), within("first_bad_width")
    error = F.when(missing.isNotNull() & (width.isNull() | (missing <= width)), F.lit("missing_row")).when(width.isNotNull(), F.lit("bad_width"))
    return bad.select("source_file", "clock", "topic", "clock_len", F.least(missing, width).alias("cut"), error.alias("error"))


def rejected_records(clocks: DataFrame, cuts: DataFrame) -> DataFrame:
    """The clock samples from each topic's ``cut`` on, with the error that ended the topic."""
    rest = clocks.join(cuts.where(F.col("cut").isNotNull()), ["source_file", "clock"]).where(F.col("idx") >= F.col("cut"))
    return rest.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        F.concat(F.lit("robot_state/"), F.col("topic")).alias("topic"),
        F.col("idx").alias("msg_index"),
        F.col("source_file").alias("source_path"),
        "error",
    )


def isolate_topic_errors(cuts: DataFrame) -> DataFrame:
    """Kept and rejected record counts per robot topic; a topic stops at its first bad record."""
    kept = F.coalesce("cut", "clock_len").cast("long")
    return cuts.select("source_file", "topic", kept.alias("kept"), (F.col("clock_len") - kept).alias("rejected"), F.col("error").alias("first_error"))


def zip_by_position(clocks: DataFrame, arrays: DataFrame, stop_at_bad_width: bool = False, bad: DataFrame | None = None) -> DataFrame:
    """Clock samples paired with the same-position row of every field array of their robot topic.

    Only positions before the first position a field lacks are kept (extra
    field rows are ignored).  With ``stop_at_bad_width`` a wrong-width row also
    ends the topic.  ``fields`` maps each field name to its values.  ``bad`` holds
    the :func:`first_bad_rows` if they are known already.
    """
    fields = F.broadcast(_topic_fields(arrays))
    bad = bad if bad is not None else first_bad_rows(clocks, arrays)
    cut = F.least("first_missing", "first_bad_width") if stop_at_bad_width else F.col("first_missing")
    clock_rows = (
        clocks
        .join(bad.select("source_file", "clock", "topic", cut.alias("cut")), ["source_file", "clock"])
        .where(F.col("cut").isNull() | (F.col("idx") < F.col("cut")))
    )
    values = (
        arrays
        .join(fields.select("topic", "array_path", "field"), "array_path")
        .groupBy("source_file", "topic", "idx")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "values"))).alias("fields"))
    )
    return clock_rows.join(values, ["source_file", "topic", "idx"]).select(
        "source_file",
        "topic",
        "idx",
        seconds_to_ns(F.col("seconds")).alias("timestamp_ns"),
        "fields",
    )


def robot_state(zipped: DataFrame) -> DataFrame:
    """Paired robot records to joint-state, pose, velocity, force-torque and end-effector fields.

    One wide row per record; fields a topic does not use are null.
    """
    f = F.col("fields")
    t = F.col("topic")
    null_d = F.lit(None).cast("array<double>")
    null_v3 = F.lit(None).cast("struct<x:double,y:double,z:double>")

    def v3(arr: Column, off: int = 0) -> Column:
        return vec3(F.get(arr, off), F.get(arr, off + 1), F.get(arr, off + 2))

    pose = f["pose"]
    vel = f["velocity"]
    force = F.coalesce(f["measured_force"], f["compensated_base_force"])
    torque = F.coalesce(f["measured_torque"], f["compensated_base_torque"])
    is_ft = t.isin("measured_force_torque", "compensated_base_force_torque")
    return zipped.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        "source_file",
        F.concat(F.lit("robot_state/"), t).alias("topic"),
        F.col("idx").alias("msg_index"),
        "timestamp_ns",
        F.when(t == "joint_state", F.array(*[F.lit(n) for n in JOINT_NAMES])).alias("names"),
        F.when(t == "joint_state", f["joint_positions"]).when(t == "end_effector", f["gripper_positions"]).otherwise(null_d).alias("positions"),
        F.when(t == "joint_state", f["joint_velocities"]).when(t == "end_effector", f["gripper_velocities"]).otherwise(null_d).alias("velocities"),
        F.when(t == "joint_state", f["joint_efforts"]).when(t == "end_effector", f["gripper_efforts"]).otherwise(null_d).alias("efforts"),
        F.when(t == "pose", v3(pose)).otherwise(null_v3).alias("position"),
        F.when(t == "pose", quaternion(F.get(pose, 3), F.get(pose, 4), F.get(pose, 5), F.get(pose, 6))).alias("orientation"),
        F.when(t == "velocity", v3(vel)).otherwise(null_v3).alias("linear"),
        F.when(t == "velocity", v3(vel, 3)).otherwise(null_v3).alias("angular"),
        F.when(is_ft, v3(force)).otherwise(null_v3).alias("force"),
        F.when(is_ft, v3(torque)).otherwise(null_v3).alias("torque"),
    )


def robot_messages(state: DataFrame) -> dict[str, DataFrame]:
    """Robot-state rows as typed messages per ontology (``data`` struct)."""
    base = ["sequence_name", "source_file", "topic", "msg_index", "timestamp_ns"]
    t = F.regexp_replace("topic", "^robot_state/", "")
    return {
        "RobotJoint": state.where(t == "joint_state").select(
            *base, F.struct("names", "positions", "velocities", "efforts").alias("data")
        ),
        "Pose": state.where(t == "pose").select(*base, F.struct("position", "orientation").alias("data")),
        "Velocity": state.where(t == "velocity").select(*base, F.struct("linear", "angular").alias("data")),
        "ForceTorque": state.where(t.isin("measured_force_torque", "compensated_base_force_torque")).select(
            *base, F.struct("force", "torque").alias("data")
        ),
        "EndEffector": state.where(t == "end_effector").select(
            *base, F.struct("efforts", "positions", "velocities").alias("data")
        ),
    }


def event_bounds(events: DataFrame) -> DataFrame:
    """Per file: first and last event time (ns, rounded half to even) and the window count."""
    return (
        events.select("source_file", seconds_to_ns_rounded(F.col("seconds")).alias("t"))
        .groupBy("source_file")
        .agg(F.min("t").alias("t0"), F.max("t").alias("t1"))
        .withColumn("n_windows", F.expr(f"(t1 - t0) div {WINDOW_NS} + 1"))
    )


def in_time_blocks(events: DataFrame) -> DataFrame:
    """Events that have a time, as ``t`` in nanoseconds, with the ``block`` of time they fall into."""
    timed = events.withColumn("t", seconds_to_ns_rounded(F.col("seconds"))).where("t is not null")
    return timed.withColumn("block", F.floor(F.col("t") / DEFAULT_BUCKET_NS))


def _windowed(events: DataFrame) -> DataFrame:
    """Events with their file's first event time ``t0`` and the ``window_index`` counted from it.

    The first time meets the events by file and block of time, so a long recording is spread over tasks.
    """
    timed = in_time_blocks(events)
    blocks = timed.groupBy("source_file", "block").agg(F.min("t").alias("least"))
    first = F.min("least").over(Window.partitionBy("source_file")).alias("t0")
    return (
        timed.join(blocks.select("source_file", "block", first), ["source_file", "block"])
        .drop("block")
        .withColumn("window_index", F.expr(f"(t - t0) div {WINDOW_NS}"))
    )


def event_windows(events: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """33 ms tumbling windows per file anchored at its first event, empty windows kept.

    Events are grouped by (file, window) -- a time-bounded group -- and the
    window grid is generated from the per-file bounds, then left-joined.  ``bounds``
    holds the :func:`event_bounds` if they are known already.
    """
    filled = (
        _windowed(events)
        .groupBy("source_file", "window_index")
        .agg(
            F.sort_array(F.collect_list(F.struct("idx", "x", "y", "polarity", "t"))).alias("evs"),
            F.max_by("t", "idx").alias("last_t"),
        )
    )
    grid = (bounds if bounds is not None else event_bounds(events)).select(
        "source_file", "t0", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_windows") - 1)).alias("window_index")
    )
    t_start = F.col("t0") + F.col("window_index") * WINDOW_NS
    return grid.join(filled, ["source_file", "window_index"], "left").select(
        "source_file",
        F.col("window_index").cast("long").alias("window_index"),
        F.coalesce(F.col("last_t"), t_start + WINDOW_NS).alias("timestamp_ns"),
        t_start.alias("t_start_ns"),
        (t_start + WINDOW_NS).alias("t_end_ns"),
        F.lit(SENSOR_WIDTH).cast("long").alias("width"),
        F.lit(SENSOR_HEIGHT).cast("long").alias("height"),
        F.coalesce(
            F.transform(
                "evs",
                lambda e: F.struct(
                    e["x"].cast("int").alias("x"),
                    e["y"].cast("int").alias("y"),
                    e["polarity"].cast("smallint").alias("polarity"),
                    (e["t"] - t_start).alias("dt_ns"),
                ),
            ),
            F.array().cast("array<struct<x:int,y:int,polarity:smallint,dt_ns:bigint>>"),
        ).alias("events"),
    )


def event_rate_stats(events: DataFrame) -> DataFrame:
    """Per file: windows, empty windows, events, mean and maximum events per window."""
    filled = _windowed(events).groupBy("source_file", "window_index").agg(F.count("*").alias("n"))
    totals = filled.groupBy("source_file").agg(F.count("*").alias("filled"), F.sum("n").alias("events"), F.max("n").alias("max_per_window"))
    return event_bounds(events).join(totals, "source_file").select(
        "source_file",
        F.col("n_windows").alias("windows"),
        (F.col("n_windows") - F.col("filled")).alias("empty_windows"),
        "events",
        (F.col("events") / F.col("n_windows")).alias("mean_per_window"),
        "max_per_window",
    )


def unpack_events(windows: DataFrame) -> DataFrame:
    """The flat event stream rebuilt from windows: ``t_ns = t_start_ns + dt_ns``."""
    return windows.select("source_file", "window_index", "t_start_ns", F.inline("events")).select(
        "source_file",
        "window_index",
        (F.col("t_start_ns") + F.col("dt_ns")).alias("t_ns"),
        "x",
        "y",
        "polarity",
    )


def rasterize_events(events: DataFrame) -> DataFrame:
    """Lit pixels of each window's RGB preview: polarity 0 red, 1 green, both yellow.

    A window with any event off the sensor or with a polarity other than 0/1
    yields one error row instead.
    """
    ev = _windowed(events)
    invalid = ~(
        (F.col("x") >= 0) & (F.col("x") < SENSOR_WIDTH) & (F.col("y") >= 0) & (F.col("y") < SENSOR_HEIGHT)
        & F.col("polarity").isin(0, 1)
    )
    bad_windows = ev.where(invalid).select("source_file", "window_index").distinct()
    pixels = (
        ev.join(bad_windows, ["source_file", "window_index"], "left_anti")
        .groupBy("source_file", "window_index", "x", "y")
        .agg(F.bool_or(F.col("polarity") == 0).alias("r"), F.bool_or(F.col("polarity") == 1).alias("g"))
        .select(
            "source_file",
            F.col("window_index").cast("long").alias("window_index"),
            F.col("x").cast("int").alias("x"),
            F.col("y").cast("int").alias("y"),
            F.when(F.col("r"), 255).otherwise(0).cast("int").alias("red"),
            F.when(F.col("g"), 255).otherwise(0).cast("int").alias("green"),
            F.lit(0).cast("int").alias("blue"),
            F.lit(None).cast("string").alias("error"),
        )
    )
    errors = bad_windows.select(
        "source_file",
        F.col("window_index").cast("long").alias("window_index"),
        F.lit(None).cast("int").alias("x"),
        F.lit(None).cast("int").alias("y"),
        F.lit(None).cast("int").alias("red"),
        F.lit(None).cast("int").alias("green"),
        F.lit(None).cast("int").alias("blue"),
        F.lit("invalid event").alias("error"),
    )
    return pixels.unionByName(errors)


def event_messages(windows: DataFrame) -> DataFrame:
    """Windows as ``EventCamera`` messages."""
    return windows.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        "source_file",
        F.lit(EVENTS_TOPIC).alias("topic"),
        F.col("window_index").alias("msg_index"),
        "timestamp_ns",
        F.struct("width", "height", "events", "t_start_ns", "t_end_ns").alias("data"),
    )


def chunk_audio(audio: DataFrame, clocks: DataFrame, max_chunk_bytes: int = MAX_CHUNK_BYTES, spans: DataFrame | None = None) -> DataFrame:
    """Byte-bounded audio chunks with start times interpolated over the matching camera clock.

    Block sample offsets are a running sum over the (small) block index of a
    track; chunk bytes are cut from the blocks with ``substring`` and joined in
    order with ``listagg``, so no track is ever concatenated whole.  ``spans`` holds
    the :func:`clock_spans` if they are known already.
    """
    blocks = audio.select(
        "source_file",
        "topic",
        "first_sample",
        (F.col("itemsize") * F.col("channels")).alias("bps"),
        "pcm",
    )
    meta = blocks.select(
        "source_file", "topic", "first_sample", "bps", F.expr("cast(length(pcm) div bps as bigint)").alias("len")
    )
    offsets = running_sum_in_group(meta, ["source_file", "topic"], "first_sample", "len", "off")
    tracks = offsets.groupBy("source_file", "topic").agg(
        F.sum("len").cast("long").alias("n"), F.first("bps").alias("track_bps")
    )
    camera = F.create_map(*[x for a, c in AUDIO_TOPICS.items() for x in (F.lit(a), F.lit(c))])
    spans = spans if spans is not None else clock_spans(clocks)
    tracks = (
        tracks.withColumn("clock", camera[F.col("topic")])
        .join(spans.select("source_file", "clock", "first", "last"), ["source_file", "clock"])
        .where(F.col("n") > 0)
    )
    tracks = tracks.withColumn("per_chunk", F.greatest(F.lit(1), F.expr(f"{max_chunk_bytes} div track_bps")).cast("long"))
    pieces = (
        offsets.join(tracks.select("source_file", "topic", "per_chunk"), ["source_file", "topic"])
        .where(F.col("len") > 0)
        .withColumn(
            "chunk_index",
            F.explode(F.sequence(F.expr("off div per_chunk"), F.expr("(off + len - 1) div per_chunk"))),
        )
        .withColumn("lo", F.greatest(F.col("off"), F.col("chunk_index") * F.col("per_chunk")))
        .withColumn("hi", F.least(F.col("off") + F.col("len"), (F.col("chunk_index") + 1) * F.col("per_chunk")))
        .join(blocks.select("source_file", "topic", "first_sample", "pcm"), ["source_file", "topic", "first_sample"])
        .select(
            "source_file",
            "topic",
            "chunk_index",
            "off",
            F.expr("substring(pcm, cast((lo - off) * bps + 1 as int), cast((hi - lo) * bps as int))").alias("piece"),
        )
    )
    chunks = pieces.groupBy("source_file", "topic", "chunk_index").agg(
        F.expr("listagg(piece) within group (order by off)").alias("data")
    )
    i = F.col("chunk_index") * F.col("per_chunk")
    length = F.least(F.col("per_chunk"), F.col("n") - i)
    d = F.col("last") - F.col("first")
    return chunks.join(tracks, ["source_file", "topic"]).select(
        "source_file",
        "topic",
        F.col("chunk_index").cast("long").alias("chunk_index"),
        seconds_to_ns(F.col("first") + (i / F.col("n")) * d).alias("timestamp_ns"),
        ((length / F.col("n")) * d).alias("duration_s"),
        length.cast("long").alias("n_samples"),
        "data",
    )


def chunk_counts(audio: DataFrame, clocks: DataFrame, max_chunk_bytes: int = MAX_CHUNK_BYTES) -> DataFrame:
    """Chunks each audio track yields (``source_file, topic, n``) without cutting any bytes.

    Tracks without their camera clock or without samples yield none.
    """
    blocks = audio.select(
        "source_file", "topic", (F.col("itemsize") * F.col("channels")).alias("bps"), F.length("pcm").alias("nbytes")
    )
    tracks = blocks.groupBy("source_file", "topic").agg(
        F.sum(F.expr("nbytes div bps")).cast("long").alias("samples"), F.first("bps").alias("bps")
    )
    camera = F.create_map(*[x for a, c in AUDIO_TOPICS.items() for x in (F.lit(a), F.lit(c))])
    has_clock = clocks.select("source_file", "clock").distinct()
    per_chunk = F.greatest(F.lit(1), F.expr(f"{max_chunk_bytes} div bps")).cast("long")
    return (
        tracks.withColumn("clock", camera[F.col("topic")])
        .join(has_clock, ["source_file", "clock"], "left_semi")
        .where(F.col("samples") > 0)
        .select("source_file", "topic", ((F.col("samples") + per_chunk - 1) / per_chunk).cast("long").alias("n"))
    )


def audio_messages(chunks: DataFrame) -> DataFrame:
    """Chunks as ``AudioDataStamped`` messages with raw sample bytes and no stream info."""
    return chunks.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        "source_file",
        "topic",
        F.col("chunk_index").alias("msg_index"),
        "timestamp_ns",
        F.struct(
            F.struct(F.col("data").alias("data")).alias("audio_data"),
            F.lit(None)
            .cast("struct<channels:smallint,sample_rate:bigint,sample_format:string,bitrate:bigint,coding_format:string>")
            .alias("audio_info"),
        ).alias("data"),
    )


def _int_key(c: str) -> Column:
    return F.col(c).try_cast("long")


def order_segments(segments: DataFrame) -> DataFrame:
    """1-based rank per file: numeric segment key, parent before children, numeric child key."""
    segs = segments.dropDuplicates(["source_file", "segment_key", "child_key"])
    w = Window.partitionBy("source_file").orderBy(
        _int_key("segment_key"), F.col("child_key").isNotNull(), _int_key("child_key"), "segment_key", "child_key"
    )
    return segs.select("source_file", "segment_key", "child_key", F.row_number().over(w).cast("long").alias("rank"))


def segment_boundaries(segments: DataFrame, action: str = "grasp") -> DataFrame:
    """Two-level segments to start and end boundary rows with grasp defaults.

    Segments without start, end or success are dropped, and a dropped parent
    drops its children.  Emission per parent: its start, its end, then each
    child's start and end; ``msg_index`` is that order per file.  A recording
    holds a handful of human-labelled segments, so one window per file is small.
    """
    segs = segments.dropDuplicates(["source_file", "segment_key", "child_key"])
    complete = F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & F.col("success").isNotNull()
    parents = segs.where(F.col("child_key").isNull() & complete)
    children = segs.where(F.col("child_key").isNotNull() & complete).join(
        parents.select("source_file", "segment_key"), ["source_file", "segment_key"], "left_semi"
    )
    kept = parents.unionByName(children)
    rows = kept.select(
        "source_file",
        "segment_key",
        "child_key",
        "success",
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("boundary"), F.col("start_s").alias("s"), F.lit(False).alias("is_terminal")),
                F.struct(F.lit("end").alias("boundary"), F.col("end_s").alias("s"), F.lit(True).alias("is_terminal")),
            )
        ),
    )
    w = Window.partitionBy("source_file").orderBy(
        _int_key("segment_key"), F.col("child_key").isNotNull(), _int_key("child_key"), "is_terminal"
    )
    return rows.select(
        "source_file",
        (F.row_number().over(w) - 1).cast("long").alias("msg_index"),
        seconds_to_ns(F.col("s")).alias("timestamp_ns"),
        "segment_key",
        "child_key",
        "boundary",
        F.lit(action).alias("action"),
        F.when(F.col("child_key").isNotNull(), F.lit(action)).alias("parent_action"),
        "success",
        "is_terminal",
    )


def segment_messages(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        "source_file",
        F.lit(SEGMENT_TOPIC).alias("topic"),
        "msg_index",
        "timestamp_ns",
        F.struct("action", "parent_action", "success", "is_terminal").alias("data"),
    )


def camera_frames(frames: DataFrame) -> DataFrame:
    """Frames of recording cameras (``<file>/<camera>``), one row per frame, with file and camera."""
    cam = file_name(F.col("video_path"))
    return (
        frames.where(cam.isin(CAMERAS))
        .withColumn("camera", cam)
        .withColumn("source_file", F.regexp_extract("video_path", r"^(.*)/[^/]*$", 1))
    )


def frame_timestamps(frames: DataFrame, clocks: DataFrame) -> DataFrame:
    """Frame time: the camera clock at the frame's position, else the container time, else 0."""
    clk = clocks.select(
        "source_file", F.col("clock").alias("camera"), F.col("idx").alias("frame_idx"), F.col("seconds").alias("clock_s")
    )
    cams = camera_frames(frames)
    time_s = F.coalesce(F.col("clock_s"), F.col("frame_time").cast("double"), F.lit(0.0))
    return cams.join(clk, ["source_file", "camera", "frame_idx"], "left").select(
        "video_path", "source_file", "camera", "frame_idx", time_s.alias("time_s"), seconds_to_ns(time_s).alias("timestamp_ns"), "image"
    )


def camera_messages(timed: DataFrame) -> DataFrame:
    return timed.select(
        sequence_name(F.col("source_file")).alias("sequence_name"),
        "source_file",
        F.col("camera").alias("topic"),
        F.col("frame_idx").alias("msg_index"),
        "timestamp_ns",
        F.struct(F.col("image").alias("data"), F.lit("jpeg").alias("format")).alias("data"),
    )


def available_sources(clocks: DataFrame, arrays: DataFrame, events: DataFrame, audio: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct (file, source name) pairs present in the recording tables."""
    return (
        clocks.select("source_file", F.concat(F.lit("timestamps/"), F.col("clock")).alias("source"))
        .unionByName(arrays.select("source_file", F.col("array_path").alias("source")))
        .unionByName(
            events.select("source_file").distinct().select(
                "source_file", F.explode(F.array(F.lit("events"), F.lit("timestamps/events"))).alias("source")
            )
        )
        .unionByName(audio.select("source_file", F.col("topic").alias("source")))
        .unionByName(segments.select("source_file", F.lit("segments_info").alias("source")))
        .distinct()
    )


def declared_topics(h5_files: DataFrame) -> DataFrame:
    """All 15 declared topics of every recording file with their required sources and order."""
    entries = [
        F.struct(
            F.lit(i).alias("topic_pos"),
            F.lit(t).alias("topic"),
            F.lit(o).alias("ontology"),
            F.array(*[F.lit(s) for s in req]).alias("required"),
        )
        for i, (t, o, req) in enumerate(DECLARED_TOPICS)
    ]
    return h5_files.select("source_file", F.inline(F.array(*entries)))


def missing_sources(h5_files: DataFrame, available: DataFrame) -> DataFrame:
    """Declared topics with at least one absent required source, listed in declared order."""
    req = declared_topics(h5_files).select("source_file", "topic", F.posexplode("required").alias("pos", "source"))
    return (
        req.join(available, ["source_file", "source"], "left_anti")
        .groupBy("source_file", "topic")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "source"))).alias("m"))
        .select("source_file", "topic", F.transform("m", lambda e: e["source"]).alias("missing"))
    )


def sync_hold(clocks: DataFrame, joint_state: DataFrame, clock: str = "hand") -> DataFrame:
    """Each sample of a camera clock with the latest joint-state message at or before it."""
    left = clocks.where(F.col("clock") == clock).select(
        "source_file", "idx", seconds_to_ns(F.col("seconds")).alias("timestamp_ns")
    )
    right = joint_state.select(
        "source_file", F.col("msg_index").alias("joint_msg_index"), F.col("timestamp_ns").alias("joint_timestamp_ns")
    )
    held = asof_backward(
        left, right, ["source_file"], "timestamp_ns", "joint_timestamp_ns", "joint_msg_index",
        ["joint_msg_index", "joint_timestamp_ns"],
    )
    return held.withColumn("lag_ns", F.col("timestamp_ns") - F.col("joint_timestamp_ns"))


def top_level_segments(boundaries: DataFrame) -> DataFrame:
    """``source_file, segment_key, start_ns, end_ns, success`` of the segments without a parent."""
    return boundaries.where(F.col("child_key").isNull()).groupBy("source_file", "segment_key").agg(
        F.min_by("timestamp_ns", "msg_index").alias("start_ns"),
        F.max_by("timestamp_ns", "msg_index").alias("end_ns"),
        F.first("success").alias("success"),
    )


def label_by_segment(poses: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each pose message with the top-level segment whose [start, end) contains it (lowest key wins)."""
    parents = top_level_segments(boundaries).withColumn("key_num", _int_key("segment_key"))
    return interval_lookup(
        poses, parents, ["source_file"], ["sequence_name", "msg_index"], "timestamp_ns", "start_ns", "end_ns",
        "key_num", ["segment_key", "success"],
    ).select("sequence_name", "msg_index", "timestamp_ns", "segment_key", "success")


def grasp_profile(boundaries: DataFrame, state: DataFrame, events: DataFrame) -> DataFrame:
    """Duration, peak force, distance moved and camera events of every top-level segment.

    Messages with a null or NaN among their three numbers are left out.  Segments and
    messages meet in slices of time, so no recording is joined as a whole.
    """
    key = ["source_file", "segment_key"]
    segments = top_level_segments(boundaries)
    slice_of = lambda t: F.floor(t / DEFAULT_BUCKET_NS)
    touched = F.explode(F.sequence(slice_of(F.col("start_ns")), slice_of(F.col("end_ns") - 1)))
    sliced = segments.where("end_ns > start_ns").select(*key, "start_ns", "end_ns", touched.alias("slice"))

    def inside(rows: DataFrame) -> DataFrame:
        return rows.withColumn("slice", slice_of(F.col("t"))).join(sliced, ["source_file", "slice"]).where("start_ns <= t and t < end_ns")

    def vectors(topic: str, field: str) -> DataFrame:
        known = F.forall(F.array(*(F.col(f"v.{c}") for c in "xyz")), lambda x: x.isNotNull() & ~F.isnan(x))
        rows = state.where(F.col("topic") == f"robot_state/{topic}")
        return rows.select("source_file", "msg_index", F.col("timestamp_ns").alias("t"), F.col(field).alias("v")).where(known)

    size = lambda x, y, z: F.sqrt(x * x + y * y + z * z)
    force = inside(vectors("measured_force_torque", "force")).groupBy(*key).agg(F.max(size(*(F.col(f"v.{c}") for c in "xyz"))).alias("peak_force"))
    before = F.lag("v").over(Window.partitionBy(*key).orderBy("msg_index"))
    steps = inside(vectors("pose", "position")).withColumn("before", before)
    path = steps.groupBy(*key).agg(F.sum(size(*(F.col(f"v.{c}") - F.col(f"before.{c}") for c in "xyz"))).alias("path_length"))
    seen = inside(events.select("source_file", seconds_to_ns_rounded(F.col("seconds")).alias("t"))).groupBy(*key).agg(F.count("*").alias("events"))
    return segments.join(force, key, "left").join(path, key, "left").join(seen, key, "left").select(
        *key,
        "success",
        ((F.col("end_ns") - F.col("start_ns")) / 1e9).alias("duration_s"),
        "peak_force",
        "path_length",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
    )


def force_at_grasp_end(boundaries: DataFrame, forces: DataFrame) -> DataFrame:
    """Measured force magnitude held from the latest force sample at each segment end."""
    left = boundaries.where(F.col("boundary") == "end").select(
        "source_file", "segment_key", "child_key", "success", F.col("timestamp_ns").alias("boundary_ns")
    )
    right = forces.select(
        "source_file",
        F.col("msg_index").alias("force_msg_index"),
        F.col("timestamp_ns").alias("force_ns"),
        F.sqrt(F.col("force.x") ** 2 + F.col("force.y") ** 2 + F.col("force.z") ** 2).alias("force_norm"),
    )
    held = asof_backward(left, right, ["source_file"], "boundary_ns", "force_ns", "force_msg_index", ["force_norm"])
    return held.select("source_file", "segment_key", "child_key", "success", "boundary_ns", "force_norm")
