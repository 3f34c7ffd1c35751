"""Read step-table episodes straight from a folder of Parquet files.

Recorders change over time, so files differ in their columns and types, and some are
cut off.  Each file's footer is read first, in tasks.  Readable files are then scanned
together with the others of their schema and brought to the columns of ``droid_steps``.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Dotted column names of step files by group, with their types; staged tables write ``_`` for each dot.
VECTORS = {
    "observation.state": ["joint_position", "cartesian_position"],
    "action": ["joint_position", "joint_velocity", "cartesian_position", "cartesian_velocity"],
    "camera_extrinsics": ["wrist_left", "exterior_1_left", "exterior_2_left"],
}
NUMBERS = {"observation.state": ["gripper_position"], "action": ["gripper_position", "gripper_velocity"]}
PLAIN = {
    "bigint": ["episode_index", "index", "frame_index", "task_index"],
    "double": ["timestamp", "reward", "discount"],
    "boolean": ["is_first", "is_last", "is_terminal", "is_episode_successful"],
    "string": ["language_instruction", "language_instruction_2", "language_instruction_3", "task_category", "building", "collector_id", "date"],
}
TYPES: dict[str, str] = {
    **{name: kind for kind, names in PLAIN.items() for name in names},
    **{f"{group}.{name}": "array<double>" for group, names in VECTORS.items() for name in names},
    **{f"{group}.{name}": "double" for group, names in NUMBERS.items() for name in names},
}
FOOTER = "path string, length bigint, modified timestamp, columns array<string>, kind string, error string"


def staged_name(column: str) -> str:
    return column.replace(".", "_")


def _store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path that Spark lists, and the path in it."""
    return (pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")) if path.startswith(("file:", "/")) else pafs.FileSystem.from_uri(path)


def _footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for path in batch["path"].to_pylist():
            store, name = _store(path)
            try:
                with store.open_input_file(name) as source:
                    schema = pq.read_schema(source).remove_metadata()
                found.append((schema.names, str(schema), None))
            except (OSError, pa.ArrowException) as error:
                found.append((None, None, f"{type(error).__name__}: {error}"))
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.list_(pa.string()), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch["path"], batch["length"], batch["modified"], *columns], names=["path", "length", "modified", "columns", "kind", "error"])


def list_step_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file at any depth below ``folder``, with its ``columns``, or with the ``error`` of one that can't be read.

    Files of no bytes are not listed, as Spark's readers pass over them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", "length", F.col("modificationTime").alias("modified")).mapInArrow(_footers, FOOTER)


def _brought_to(kind: str, column: Column, given: str) -> Column:
    """A column as ``kind``; values that can't be converted become null."""
    if kind.startswith("array<") and given.startswith("array<"):
        return F.transform(column, lambda v: v.try_cast(kind[6:-1]))
    return F.lit(None).cast(kind) if kind.startswith("array<") or given.startswith(("array<", "struct<", "map<")) else column.try_cast(kind)


def read_step_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of all readable ``files`` as a staged step table; a column that a file lacks is null.

    Spark's driver gets the paths of the files, as it does for any table.
    """
    groups = files.where("error is null").groupBy("kind").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for group in groups:
        rows = spark.read.parquet(*group["paths"])
        given = dict(rows.dtypes)
        own = [(_brought_to(kind, F.col(f"`{c}`"), given[c]) if c in given else F.lit(None).cast(kind)).alias(staged_name(c)) for c, kind in TYPES.items()]
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        parts.append(rows.select(plain_path(path).alias("source_path"), F.col("_metadata.row_index").alias("row_index"), *own))
    if not parts:
        return spark.createDataFrame([], ", ".join(["source_path string", "row_index bigint", *(f"{staged_name(c)} {k}" for c, k in TYPES.items())]))
    return functools.reduce(DataFrame.unionByName, parts)


def plain_path(path: Column) -> Column:
    """A file's path without the ``file:`` that Spark puts before local ones."""
    return F.regexp_replace(path, "^file:/+", "/")


def path_below(folder: str) -> Column:
    """The part of ``source_path`` after its folder.

    The folder's length is a plain number: as an expression on a constant, Spark would compute it anew for every query
    on the files, and its replacement of patterns gives wrong strings if queries are planned at the same time.
    """
    return F.substring("source_path", len(re.sub("^file:/+", "/", folder)) + 1, 1 << 20)
