"""Expected values written by hand for jobs over small made-up recordings."""

from __future__ import annotations

import json
import math
import random

from sensorlake.operators import ingest, mml, tfds
from sensorlake.operators import reassemble as rs
from sensorlake.plans import ingest as plans
from sensorlake.sources import warehouse as wh

BAG = "bag_path string, topic string, msgtype string, idx bigint, timestamp_ns bigint, payload string, blob binary"
FILES = "file_id bigint, root string, path string, length bigint, modified timestamp"
STORED = "sequence_name string, dataset_id string, run_id string, stored_at timestamp, stored_bytes bigint"


def test_message_gaps_span_missing_positions_and_blocks(spark) -> None:
    times = {0: 0, 1: 10, 3: 40, 70_000: 100}
    rows = [("b", " /tf", "t", i, t, None, None) for i, t in times.items()] + [("c", "tf", "t", 0, 5, None, None)]
    found = mml.topic_rate_quantiles(mml.messages(spark.createDataFrame(rows, BAG))).collect()
    assert [tuple(r) for r in found] == [("/tf", 3, 30, 60, 60)]


def test_bags_count_each_message_once_and_stay_published_without_any(spark, tmp_path) -> None:
    joints = json.dumps({"name": ["a"], "position": [1.0], "velocity": [], "effort": []})
    short = json.dumps({"data": [1.0] * 6})
    rows = [("/r/mml/a.bag", "/iiwa/joint_states", t, i, i, joints, None) for i, t in enumerate(["sensor_msgs/JointState", "other/Type"])]
    rows += [("/r/mml/b.bag", "/iiwa/TorqueController/command", "std_msgs/Float64MultiArray", 0, 0, short, None)]
    files = spark.createDataFrame([(i, "/r/mml", f"/r/mml/{n}.bag", 9, None) for i, n in enumerate("ab")], FILES)
    run = plans.new_run(spark, str(tmp_path / "wh"))
    out = ingest.ingest_bags(run, spark.createDataFrame(rows, BAG), files, spark.createDataFrame([], STORED))
    assert {r.sequence_name: (r.status, r.topics_found, r.messages) for r in out.collect()} == {"mml_a": ("ingested", 1, 2), "mml_b": ("ingested", 1, 0)}
    rejects = wh.read_table(spark, run.warehouse, "rejects", wh.REJECTS_SCHEMA).collect()
    assert [(r.sequence_name, r.msg_index, r.error) for r in rejects] == [("mml_b", 0, "bad_length")]


def test_a_failing_root_leaves_the_others_of_its_format(spark, tmp_path, monkeypatch) -> None:
    rows = [(f"/r/{n}/a_{n}.bag", "/trialInfo", "std_msgs/String", 0, 0, json.dumps({"data": n}), None) for n in ("x", "y")]
    files = [(i, f"/r/{n}", f"/r/{n}/a_{n}.bag", 9, None) for i, n in enumerate(("x", "y"))]
    tables = {"recording_files": spark.createDataFrame(files, FILES), "bag_messages": spark.createDataFrame(rows, BAG), "stored_sequences": spark.createDataFrame([], STORED)}
    formats = spark.createDataFrame([("/r/x", "mml"), ("/r/y", "mml"), ("/r/z", None)], "root string, dataset_id string")
    whole = ingest.ingest_bags

    def broken(run, messages, files, stored):
        if files.where("root = '/r/x'").count():
            raise ValueError("unreadable " + "x" * 600)
        return whole(run, messages, files, stored)

    monkeypatch.setattr(ingest, "ingest_bags", broken)
    for other in ("ingest_step_tables", "ingest_recordings", "ingest_shards"):
        monkeypatch.setattr(ingest, other, lambda run, *_: spark.createDataFrame([], "root string, sequence_name string, source_path string, episode_index bigint, status string, message_count int, local_bytes int, error string"))
    tables |= {n: tables["recording_files"] for n in ("video_frames", "rt1_episodes")}
    tables["droid_steps"] = spark.createDataFrame([], "source_path string")
    tables["tfds_manifests"] = spark.createDataFrame([], "root string, file_name string, content string")
    out = {r.root: r for r in ingest.ingest_all(plans.new_run(spark, str(tmp_path / "wh")), tables, formats).collect()}
    assert {n: (r.status, r.sequence_name, r.message_count) for n, r in out.items()} == {
        "/r/x": ("failed", None, 0), "/r/y": ("ingested", "mml_a_y", 1), "/r/z": ("failed", None, 0)
    }
    assert len(out["/r/x"].error) > 600


def test_only_episodes_of_present_shards_are_found(spark) -> None:
    info = json.dumps({"splits": [{"name": "train", "shardLengths": ["2", "1", "2"]}]})
    manifests = spark.createDataFrame([(r, "dataset_info.json", info) for r in ("/r/a", "/r/b")], "root string, file_name string, content string")
    files = spark.createDataFrame([(1, "/r/a", "/r/a/fractal20220817_data-train.tfrecord-00002-of-00003", 1, None)], FILES)
    assert sorted(map(tuple, tfds.available_episodes(manifests, files).collect())) == [("/r/a", 2, 3), ("/r/a", 2, 4)]


def robot_tables(spark):
    """Poses 0 to 4 with the fourth too short, and forces that end after two of three clock samples."""
    clocks = [("f.h5", "pose", i, 10.0 + i) for i in range(5)] + [("f.h5", "measured_force", i, 10.5 + i) for i in range(3)]
    arrays = [("f.h5", "robot_state/pose", i, [3.0 * i, 4.0 * i, 0.0, 0.0, 0.0, 0.0, 1.0][: 6 if i == 3 else 7]) for i in range(5)]
    for name in ("force", "torque"):
        arrays += [("f.h5", f"robot_state/measured_{name}", i, [0.0, 3.0 + i, 4.0]) for i in range(2)]
    return (
        spark.createDataFrame(clocks, "source_file string, clock string, idx bigint, seconds double"),
        spark.createDataFrame(arrays, "source_file string, array_path string, idx bigint, values array<double>"),
    )


def test_topics_stop_at_their_first_bad_record(spark) -> None:
    clocks, arrays = robot_tables(spark)
    cuts = rs.topic_cuts(rs.first_bad_rows(clocks, arrays))
    assert {r.topic: tuple(r)[2:] for r in rs.isolate_topic_errors(cuts).collect()} == {"pose": (3, 2, "bad_width"), "measured_force_torque": (2, 1, "missing_row")}
    rejected = {(r.topic, r.msg_index, r.error) for r in rs.rejected_records(clocks, cuts).collect()}
    assert rejected == {("robot_state/pose", 3, "bad_width"), ("robot_state/pose", 4, "bad_width"), ("robot_state/measured_force_torque", 2, "missing_row")}


def test_grasps_are_profiled_from_what_falls_into_them(spark) -> None:
    segments = [("f.h5", "1", None, 10.0, 12.0, True), ("f.h5", "2", None, 12.0, 12.5, False), ("f.h5", "1", "1", 10.0, 11.0, True)]
    segments = spark.createDataFrame(segments, "source_file string, segment_key string, child_key string, start_s double, end_s double, success boolean")
    events = spark.createDataFrame([("f.h5", i, t, 1, 1, 1) for i, t in enumerate((10.0, 11.9, 12.0))], "source_file string, idx bigint, seconds double, x int, y int, polarity smallint")
    found = rs.grasp_profile(rs.segment_boundaries(segments), rs.robot_state(rs.zip_by_position(*robot_tables(spark))), events)
    rows = {r.segment_key: tuple(r)[2:] for r in found.collect()}
    assert rows == {"1": (True, 2.0, math.sqrt(32), 5.0, 2), "2": (False, 0.5, None, None, 1)}


def test_event_rates_count_empty_windows(spark) -> None:
    events = [("f", i, t, 1, 1, 1) for i, t in enumerate((1.0, 1.001, 1.1))]
    found = rs.event_rate_stats(spark.createDataFrame(events, "source_file string, idx bigint, seconds double, x int, y int, polarity smallint"))
    assert [tuple(r) for r in found.collect()] == [("f", 4, 2, 3, 0.75, 2)]


def test_the_first_missing_row_of_an_array_is_found_at_any_place(spark) -> None:
    draw, rows, want = random.Random(2), [], {}
    for f in range(60):
        n = draw.choice([0, 1, 31, 32, 33, 64, 200])
        lost = {draw.randrange(n) for _ in range(draw.choice([0, 0, 1, 2])) if n} | set(range(32, 64) if draw.random() < 0.2 else [])
        there = [i for i in range(n) if i not in lost]
        wrong = draw.choice([None, *there])
        rows += [(f"f{f}", "robot_state/pose", i, [1.0] * (6 if i == wrong else 7)) for i in there]
        want[f"f{f}"] = min(set(range(n + 1)) - set(there)), wrong
    arrays = spark.createDataFrame(rows, "source_file string, array_path string, idx bigint, values array<double>")
    clocks = spark.createDataFrame([(f, "pose", 0, 1.0) for f in want], "source_file string, clock string, idx bigint, seconds double")
    found = rs.first_bad_rows(clocks, arrays).where("topic = 'pose'").collect()
    assert {r.source_file: (r.first_missing, r.first_bad_width) for r in found} == want
