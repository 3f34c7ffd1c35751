"""Golden cases of the column helpers: clocks, quaternions, topic names, episode paths."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions import (
    build_episode_path,
    euler_to_quaternion,
    normalize_topic,
    parse_episode_path,
    seconds_to_ns,
    seconds_to_ns_rounded,
    step_clock_ns,
)


def test_clock_rules(spark) -> None:
    row = spark.range(1).select(
        seconds_to_ns(F.lit(1.001)).alias("trunc"),
        seconds_to_ns_rounded(F.lit(1.001)).alias("rint"),
        seconds_to_ns(F.lit(float("nan"))).alias("nan"),
        *[step_clock_ns(F.lit(i)).alias(f"s{i}") for i in range(5)],
    ).first()
    assert row["trunc"] == 1000999999
    assert row["rint"] == 1001000000
    assert row["nan"] is None
    assert [row[f"s{i}"] for i in range(5)] == [0, 333333333, 666666667, 1000000000, 1333333333]


def test_euler_quarter_turn_about_z(spark) -> None:
    q = spark.range(1).select(euler_to_quaternion(F.lit(0.0), F.lit(0.0), F.lit(math.pi / 2)).alias("q")).first()["q"]
    assert abs(q["x"]) < 1e-12 and abs(q["y"]) < 1e-12
    assert abs(q["z"] - math.sqrt(0.5)) < 1e-12 and abs(q["w"] - math.sqrt(0.5)) < 1e-12


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(*[st.floats(-math.pi, math.pi)] * 3), min_size=1, max_size=20))
def test_quaternions_have_unit_norm(spark, angles) -> None:
    df = spark.createDataFrame(angles, "rx double, ry double, rz double")
    for r in df.select(euler_to_quaternion(F.col("rx"), F.col("ry"), F.col("rz")).alias("q")).collect():
        q = r["q"]
        assert abs(q["x"] ** 2 + q["y"] ** 2 + q["z"] ** 2 + q["w"] ** 2 - 1.0) < 1e-12


def test_topic_names(spark) -> None:
    raw = [" a/b ", "/a", "a\t", "\n/x/y ", "   ", "Iiwa/Cmd"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    once = df.select("raw", normalize_topic(F.col("raw")).alias("t"))
    twice = once.select("raw", "t", normalize_topic(F.col("t")).alias("tt"))
    got = {r["raw"]: (r["t"], r["tt"]) for r in twice.collect()}
    assert got[" a/b "] == ("/a/b", "/a/b")
    assert got["/a"] == ("/a", "/a")
    assert got["a\t"] == ("/a", "/a")
    assert got["\n/x/y "] == ("/x/y", "/x/y")
    assert got["   "] == (None, None)
    assert got["Iiwa/Cmd"] == ("/Iiwa/Cmd", "/Iiwa/Cmd")


def test_episode_paths_round_trip(spark) -> None:
    rows = [("/d/data/chunk-000/file-000.parquet", 0), ("/d/x.parquet", 123), ("/d/y.parquet", 1234567)]
    df = spark.createDataFrame(rows, "p string, e bigint").withColumn("v", build_episode_path(F.col("p"), F.col("e")))
    path, ep = parse_episode_path(F.col("v"))
    out = df.select("p", "e", "v", path.alias("pp"), ep.alias("pe")).collect()
    assert out[0]["v"] == "/d/data/chunk-000/file-000@@000000.parquet"
    assert out[2]["v"] == "/d/y@@1234567.parquet"
    assert all(r["pp"] == r["p"] and r["pe"] == r["e"] for r in out)
    plain = spark.range(1).select(parse_episode_path(F.lit("/d/z.parquet"))[1].alias("e")).first()["e"]
    assert plain == 0
