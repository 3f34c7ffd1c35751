"""Load the staging tables that scans of raw recordings produce.

A tables folder holds one Parquet dataset per table (``<dir>/<name>.parquet``):

``recording_files``  file listing of every recording root
``droid_steps``      step rows of step-table files, with ``source_path`` and ``row_index``
``video_frames``     decoded video frames (``video_path``, ``frame_idx``, ``frame_time``, ``image``)
``h5_clocks``        time arrays of HDF5 recordings
``h5_arrays``        data arrays of HDF5 recordings, one row per array row
``h5_events``        event-camera events
``h5_audio``         raw audio sample blocks
``h5_segments``      labelled grasp segments
``tfds_manifests``   JSON manifests of episode-shard roots
``rt1_episodes``     one nested record per episode of a present shard
``bag_messages``     ROS bag messages with JSON payloads
``stored_sequences`` catalog of sequences stored by earlier runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one staging table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table that is one file or a folder of files.

    The stream source treats a plain path as a folder; turning the last
    character into a one-letter glob (``…parque[t]``) matches the same file or
    folder while letting the source list it either way.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
