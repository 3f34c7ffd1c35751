"""Plugged-in formats and message types."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from sensorlake.operators import extensions


def test_a_format_reads_what_it_detects_and_discovers(spark) -> None:
    files = spark.createDataFrame([("/r/a", "/r/a/1.log"), ("/r/a", "/r/a/2.tmp"), ("/r/b", "/r/b/3.log")], "root string, path string")
    rows = [(p, p[-5], 0, 7, p) for p in ("/r/a/1.log", "/r/a/2.tmp", "/r/b/3.log", "/gone/4.log")]
    lines = spark.createDataFrame(rows, "source_path string, sequence_name string, msg_index bigint, timestamp_ns bigint, line string")
    registry = extensions.NormalizerRegistry()
    registry.register("line", "String", lambda: F.struct(F.col("line").alias("data")))
    fmt = extensions.DatasetFormat(
        "logs",
        detect=lambda f: f.groupBy("root").agg((F.col("root") == "/r/a").alias("matches")),
        discover=lambda t: t["lines"].where("source_path like '%.log'").select("sequence_name", "source_path"),
        read=lambda t: t["lines"],
        topics={"/line": "line"},
    )
    out = extensions.run_format(fmt, registry, {"recording_files": files, "lines": lines})["String"].collect()
    assert [(r.sequence_name, r.topic, r.data.data) for r in out] == [("1", "/line", "/r/a/1.log")]


def test_topics_of_one_type_come_from_one_pass(spark, tmp_path) -> None:
    spark.createDataFrame([("s", 0, 7, "x", 2)], "sequence_name string, msg_index bigint, timestamp_ns bigint, line string, size int").write.parquet(str(tmp_path / "lines"))
    registry = extensions.NormalizerRegistry()
    registry.register("line", "String", lambda: F.struct(F.col("line").alias("data")))
    registry.register("upper", "String", lambda: F.struct(F.upper("line").alias("data")))
    registry.register("size", "Integer64", lambda: F.struct(F.col("size").alias("data")))
    files = spark.createDataFrame([("/r", "/r/1")], "root string, path string")
    fmt = extensions.DatasetFormat(
        "logs",
        detect=lambda f: f.select("root", F.lit(True).alias("matches")),
        discover=lambda t: t["recording_files"].select(F.lit("s").alias("sequence_name"), F.col("path").alias("source_path")),
        read=lambda t: spark.read.parquet(str(tmp_path / "lines")),
        topics={"/line": "line", "/upper": "upper", "/size": "size"},
    )
    out = extensions.run_format(fmt, registry, {"recording_files": files})
    assert sorted((r.topic, r.data.data) for r in out["String"].collect()) == [("/line", "x"), ("/upper", "X")]
    assert [(r.topic, r.data.data) for r in out["Integer64"].collect()] == [("/size", 2)]
    plan = out["String"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("] parquet") == 1


def test_types_are_compared_at_every_level(spark) -> None:
    point = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
    track = extensions.MessageType(
        "Track",
        [
            extensions.FieldSpec("points", ArrayType(point), length=2),
            extensions.FieldSpec("widths", ArrayType(DoubleType()), nullable=False, length=1, min_value=0.0),
            extensions.FieldSpec("note", StringType()),
        ],
    )
    rows = [("a", ([(1.0, 2)], [1.0])), ("b", (None, [-1.0])), ("c", ([], None))]
    table = spark.createDataFrame(rows, "id string, data struct<points:array<struct<x:double,y:int>>,widths:array<double>>")
    wrong = ["points[].y: double, not int", "note: missing"]
    found = {r.rule: (r.checked, r.violations) for r in extensions.check_table(table, track).collect()}
    assert found == {wrong[0]: (3, 3), wrong[1]: (3, 3), "widths: not null": (3, 1), "widths: length 1": (3, 0), "widths: range": (3, 1)}
    broken = {r.id: r.broken for r in extensions.broken_rows(table, track).collect()}
    assert broken == {"a": wrong, "b": [*wrong, "widths: range"], "c": [*wrong, "widths: not null"]}
