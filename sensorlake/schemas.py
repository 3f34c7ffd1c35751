"""Message types shared by every dataset, as Spark struct types.

A message is ``(timestamp_ns bigint, data <type>)``.  One table per type holds
messages of every dataset, so a type looks the same whatever its source.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


V3 = _struct(("x", DoubleType()), ("y", DoubleType()), ("z", DoubleType()))
V2 = _struct(("x", DoubleType()), ("y", DoubleType()))
QUATERNION = _struct(("x", DoubleType()), ("y", DoubleType()), ("z", DoubleType()), ("w", DoubleType()))
DOUBLES = ArrayType(DoubleType())

ONTOLOGY: dict[str, StructType] = {
    "RobotJoint": _struct(
        ("names", ArrayType(StringType())), ("positions", DOUBLES), ("velocities", DOUBLES), ("efforts", DOUBLES)
    ),
    "Pose": _struct(("position", V3), ("orientation", QUATERNION)),
    "Velocity": _struct(("linear", V3), ("angular", V3)),
    "ForceTorque": _struct(("force", V3), ("torque", V3)),
    "EndEffector": _struct(("efforts", DOUBLES), ("positions", DOUBLES), ("velocities", DOUBLES)),
    "EventCamera": _struct(
        ("width", LongType()),
        ("height", LongType()),
        (
            "events",
            ArrayType(_struct(("x", IntegerType()), ("y", IntegerType()), ("polarity", ShortType()), ("dt_ns", LongType()))),
        ),
        ("t_start_ns", LongType()),
        ("t_end_ns", LongType()),
    ),
    "AudioInfo": _struct(
        ("channels", ShortType()),
        ("sample_rate", LongType()),
        ("sample_format", StringType()),
        ("bitrate", LongType()),
        ("coding_format", StringType()),
    ),
    "AudioData": _struct(("data", BinaryType())),
    "AudioDataStamped": _struct(
        ("audio_data", _struct(("data", BinaryType()))),
        (
            "audio_info",
            _struct(
                ("channels", ShortType()),
                ("sample_rate", LongType()),
                ("sample_format", StringType()),
                ("bitrate", LongType()),
                ("coding_format", StringType()),
            ),
        ),
    ),
    "CompressedImage": _struct(("data", BinaryType()), ("format", StringType())),
    "SegmentInfo": _struct(
        ("action", StringType()), ("parent_action", StringType()), ("success", BooleanType()), ("is_terminal", BooleanType())
    ),
    "JointTorqueCommand": _struct(("names", ArrayType(StringType())), ("torques", DOUBLES)),
    "TekscanSensor": _struct(("values", DOUBLES), ("rows", LongType()), ("cols", LongType())),
    "TerminateEpisode": _struct(("terminate_episode", ArrayType(IntegerType()))),
    "TextEmbedding": _struct(("values", ArrayType(FloatType()))),
    "Vector3dBounds": _struct(("min", V3), ("max", V3)),
    "Vector3dFrame": _struct(("x_axis", V3), ("y_axis", V3), ("z_axis", V3)),
    "WorkspaceBounds": _struct(("values", ArrayType(DOUBLES))),
    "Vector2d": V2,
    "Vector3d": V3,
    "Quaternion": QUATERNION,
    "Boolean": _struct(("data", BooleanType())),
    "Integer64": _struct(("data", LongType())),
    "Floating64": _struct(("data", DoubleType())),
    "Floating32": _struct(("data", FloatType())),
    "String": _struct(("data", StringType())),
}

# Columns of every per-type message table, besides the ``data`` struct.
MESSAGE_KEY = ["dataset_id", "run_id", "sequence_name", "topic", "msg_index", "timestamp_ns"]

# The audio coding formats a stream may declare (lower case).
AUDIO_CODING_FORMATS = ["wave", "mp3", "flac", "ogg", "aac", "opus", "m4a"]
