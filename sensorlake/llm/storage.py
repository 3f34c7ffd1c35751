"""Intermediate tables and arrays in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files under ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that a lost executor costs a re-read only."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and "://" not in path else path)


def write_array(path: str, values: np.ndarray) -> None:
    """Write raw numbers; a repeated attempt of a task replaces the file with equal bytes."""
    fs, name = file_system(path)
    fs.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex[:8]}"
    with fs.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    fs.move(part, name)


def map_array(path: str, kind: type, size: int) -> np.ndarray:
    """Memory-map an array; one in a remote store is first copied to an unlinked local file."""
    if not size:
        return np.empty(0, kind)
    fs, name = file_system(path)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(name, kind, "r", shape=(size,))
    with tempfile.TemporaryFile() as local, fs.open_input_stream(name) as source:
        while block := source.read(1 << 22):
            local.write(block)
        local.flush()
        return np.memmap(local, kind, "r", shape=(size,))
