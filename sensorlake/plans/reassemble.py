"""HDF5-recording jobs: robot state, event windows, audio chunks, segments, cameras and time joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import reassemble as rs
from sensorlake.operators import resampling
from sensorlake.session import fresh_warehouse, new_run_id
from sensorlake.sources import warehouse as wh
from sensorlake.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def h5_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording files ending ``.h5`` as ``source_file``."""
    return _t(spark, tables_dir, "recording_files").where(F.col("path").endswith(".h5")).select(
        F.col("path").alias("source_file"), "root", "length"
    ).dropDuplicates(["source_file"])


def zip_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock samples paired by position with the rows of their robot topic's field arrays."""
    return rs.zip_by_position(_t(spark, tables_dir, "h5_clocks"), _t(spark, tables_dir, "h5_arrays"))


def robot_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.robot_state(rs.zip_by_position(_t(spark, tables_dir, "h5_clocks"), _t(spark, tables_dir, "h5_arrays")))


def reassemble_robot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paired robot records as joint-state, pose, velocity, force-torque and end-effector rows."""
    return robot_state_rows(spark, tables_dir).drop("source_file")


def isolate_topic_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and rejected record counts per robot topic, with the first error kind; the rejected records go to ``rejects``."""
    clocks, warehouse = _t(spark, tables_dir, "h5_clocks"), fresh_warehouse(spark)
    cuts = wh.checkpoint_table(spark, rs.topic_cuts(rs.first_bad_rows(clocks, _t(spark, tables_dir, "h5_arrays"))), warehouse, "topic_cuts")
    wh.write_table(warehouse, "rejects", rs.rejected_records(clocks, cuts), wh.REJECTS_SCHEMA, rs.DATASET_ID, new_run_id())
    return rs.isolate_topic_errors(cuts)


def available_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.available_sources(
        _t(spark, tables_dir, "h5_clocks"),
        _t(spark, tables_dir, "h5_arrays"),
        _t(spark, tables_dir, "h5_events"),
        _t(spark, tables_dir, "h5_audio"),
        _t(spark, tables_dir, "h5_segments"),
    )


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared topics of every recording file whose required sources are absent."""
    return rs.missing_sources(h5_files(spark, tables_dir), available_sources(spark, tables_dir))


def event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """33 ms event-camera windows per recording, empty windows kept."""
    return rs.event_windows(_t(spark, tables_dir, "h5_events"))


def event_rate_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of events per 33 ms window per recording."""
    return rs.event_rate_stats(_t(spark, tables_dir, "h5_events"))


def rasterize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lit pixels of every event window's RGB preview."""
    return rs.rasterize_events(_t(spark, tables_dir, "h5_events"))


def unpack_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat event stream rebuilt from the windows."""
    return rs.unpack_events(rs.event_windows(_t(spark, tables_dir, "h5_events")))


def chunk_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-bounded audio chunks timed by the matching camera clock."""
    return rs.chunk_audio(_t(spark, tables_dir, "h5_audio"), _t(spark, tables_dir, "h5_clocks"))


def segment_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end boundary messages of the labelled grasp segments."""
    return rs.segment_boundaries(_t(spark, tables_dir, "h5_segments"))


def order_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric order of segment keys, parents before children."""
    return rs.order_segments(_t(spark, tables_dir, "h5_segments"))


def frame_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of every recording-camera frame."""
    return rs.frame_timestamps(_t(spark, tables_dir, "video_frames"), _t(spark, tables_dir, "h5_clocks")).select(
        "video_path", "frame_idx", "time_s", "timestamp_ns"
    )


def sync_hold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hand-camera sample with the latest joint-state message at or before it."""
    state = robot_state_rows(spark, tables_dir).where(F.col("topic") == "robot_state/joint_state")
    return rs.sync_hold(_t(spark, tables_dir, "h5_clocks"), state).select(
        "source_file", "idx", "timestamp_ns", "joint_msg_index", "joint_timestamp_ns", "lag_ns"
    )


def label_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pose sample labelled with its enclosing top-level grasp segment's outcome."""
    poses = robot_state_rows(spark, tables_dir).where(F.col("topic") == "robot_state/pose").select(
        "sequence_name", "source_file", "msg_index", "timestamp_ns"
    )
    return rs.label_by_segment(poses, rs.segment_boundaries(_t(spark, tables_dir, "h5_segments")))


def force_at_grasp_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured force magnitude at the end of every grasp segment."""
    forces = robot_state_rows(spark, tables_dir).where(F.col("topic") == "robot_state/measured_force_torque")
    return rs.force_at_grasp_end(rs.segment_boundaries(_t(spark, tables_dir, "h5_segments")), forces)


def resample_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robot state of every recording at 10 Hz, each value held from its latest message, with the grasp segment it falls in."""
    boundaries = rs.segment_boundaries(_t(spark, tables_dir, "h5_segments"))
    return resampling.with_segments(resampling.resample(robot_state_rows(spark, tables_dir)), boundaries)


def grasp_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration, peak force, distance moved and camera events of every labelled grasp, beside its outcome."""
    boundaries = rs.segment_boundaries(_t(spark, tables_dir, "h5_segments"))
    return rs.grasp_profile(boundaries, robot_state_rows(spark, tables_dir), _t(spark, tables_dir, "h5_events"))
