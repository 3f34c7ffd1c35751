"""Bag normalizers, format detection, catalog figures and time joins, from small made-up recordings."""

from __future__ import annotations

import json

from sensorlake.operators import catalog, files, mml, tfds
from sensorlake.operators import reassemble as rs

BAG = "bag_path string, topic string, msgtype string, idx bigint, timestamp_ns bigint, payload string, blob binary"
FILES = "root string, path string, length bigint"


def bag(spark, rows):
    return mml.messages(spark.createDataFrame([("/r/a.bag", t, "any", i, 10 * i, p if p is None else json.dumps(p), b) for i, (t, p, b) in enumerate(rows)], BAG))


def test_audio_info_needs_its_keys_and_a_known_format(spark) -> None:
    info = {"channels": 2, "sample_rate": 16000, "sample_format": "S16LE", "bitrate": 128, "coding_format": "WAVE"}
    rows = [(mml.AUDIO_DATA_TOPIC, None, b"ab"), (mml.AUDIO_INFO_TOPIC, info, None), (mml.AUDIO_INFO_TOPIC, {**info, "coding_format": "none such"}, None)]
    rows += [(mml.AUDIO_INFO_TOPIC, {k: v for k, v in info.items() if k != "channels"}, None), ("/other", info, None)]
    found = {r.msg_index: r for r in mml.audio(bag(spark, rows)).collect()}
    assert sorted(found) == [0, 1, 2, 3] and bytes(found[0].data) == b"ab"
    assert tuple(found[1])[5:] == (2, 16000, "S16LE", 128, "wave", None)
    assert [found[i].error for i in (2, 3)] == ["unknown coding format", "missing key"] and found[2].channels is None


def test_torques_need_seven_values_and_tactile_frames_any(spark) -> None:
    seven = [float(i) for i in range(7)]
    rows = [(mml.TORQUE_TOPIC, {"data": seven}, None), (mml.TORQUE_TOPIC, {"data": seven[:6]}, None), (mml.TACTILE_TOPIC, {"data": [1.5]}, None), (mml.TACTILE_TOPIC, {}, None)]
    msgs = bag(spark, rows)
    torques = sorted(tuple(r)[1:] for r in mml.joint_torque_command(msgs).collect())
    assert torques == [(0, 0, mml.TORQUE_NAMES, seven, None), (1, 10, None, None, "bad_length")]
    assert sorted(tuple(r)[1:] for r in mml.tekscan_sensor(msgs).collect()) == [(2, 20, [1.5], None, None, None), (3, 30, None, None, None, "null data")]


def test_standard_messages_fill_the_fields_of_their_topic(spark) -> None:
    pose = {"position": {"x": 1.0, "y": 2.0, "z": 3.0}, "orientation": {"x": 0.0, "y": 0.0, "z": 0.0, "w": 1.0}}
    joints = {"name": ["a"], "position": [0.5], "velocity": [], "effort": [2.0]}
    msgs = bag(spark, [("iiwa/joint_states", joints, None), (mml.POSE_TOPIC, {"pose": pose}, None), (mml.TEXT_TOPIC, {"data": "cup"}, None)])
    a, b, c = sorted(mml.standard_messages(msgs).collect(), key=lambda r: r.msg_index)
    assert (a.names, a.positions, a.velocities, a.efforts, a.position, a.text) == (["a"], [0.5], [], [2.0], None, None)
    assert (tuple(b.position), tuple(b.orientation), b.names, c.text, c.position) == ((1, 2, 3), (0, 0, 0, 1), None, "cup", None)


def test_a_bag_without_requested_topics_is_skipped(spark) -> None:
    rows = [("/r/a.bag", " tekscan/frame", "t", i, i, None, None) for i in range(3)] + [("/r/b.bag", "/tf", "t", 0, 0, None, None)]
    found = mml.resolve_topics(spark.createDataFrame(rows, BAG)).collect()
    assert len(found) == 2 * len(mml.REQUESTED_TOPICS)
    assert {(r.bag_path, r.topic, r.message_count) for r in found if r.present} == {("/r/a.bag", "/tekscan/frame", 3)}
    assert {r.bag_path for r in found if r.skip_bag} == {"/r/b.bag"}


def test_formats_are_detected_in_order_of_precedence(spark) -> None:
    shard = files.SHARD_PREFIX + "00000-of-00001"
    listing = {
        "/shards": ["v/dataset_info.json", "v/features.json", f"v/{shard}", "x.h5"],
        "/torn": ["a/dataset_info.json", "b/features.json", f"b/{shard}", "deep/x.h5"],
        "/h5": ["x.h5", "data/y.parquet"],
        "/bags": ["x.bag", "y.bag"],
        "/split": ["x.bag", "y.bag", "z/y.parquet"],
        "/meta": ["meta/y.parquet", "._z.parquet"],
    }
    rows = [(root, f"{root}/{name}", 1) for root, names in listing.items() for name in names]
    topics = [("/bags/y.bag", t) for t in files.MML_SIGNATURE] + [("/split/x.bag", t) for t in files.MML_SIGNATURE[:2]] + [("/split/y.bag", files.MML_SIGNATURE[2])]
    messages = spark.createDataFrame(topics * 2, "bag_path string, topic string")
    listed = spark.createDataFrame(rows, FILES)
    assert {r.root: r.dataset_id for r in files.detect_format(listed, messages).collect()} == {
        "/shards": "fractal_rt1", "/torn": None, "/h5": "reassemble", "/bags": "mml", "/split": "droid", "/meta": None
    }
    assert {tuple(r) for r in files.match_signature(listed, messages).collect()} == {("/bags", True, 1), ("/split", False, 0)}


def test_sizes_are_shared_by_the_sequences_of_a_file(spark) -> None:
    rows = [("a", "d", "/f", 0), ("b", "d", "/f", 1), ("c", "d", "/g", None), ("e", "d", "/gone", None)]
    sizes = catalog.source_bytes(
        spark.createDataFrame(rows, "sequence_name string, dataset_id string, source_path string, episode_index bigint"),
        spark.createDataFrame([("/", "/f", 2 << 20), ("/", "/g", 1 << 20), ("/", "/g", 1 << 20)], FILES),
    )
    assert {r.sequence_name: r.local_bytes for r in sizes.collect()} == {"a": 1 << 20, "b": 1 << 20, "c": 1 << 20, "e": 0}
    stored = spark.createDataFrame([("d", "a", 1 << 19), ("d", "c", 1 << 19), ("d", "lost", None), ("x", "lost2", 5)], "dataset_id string, sequence_name string, stored_bytes bigint")
    assert {r.dataset_id: tuple(r)[1:] for r in catalog.compression_stats(stored, sizes).collect()} == {"d": (2.0, 1.0, 2.0, 50.0), "x": (None, None, None, None)}
    merged = catalog.merge_catalog(stored, spark.createDataFrame([("a",), ("new",), ("new",)], "sequence_name string"))
    assert {tuple(r) for r in merged.collect()} == {("a", "stored"), ("c", "stored"), ("lost", "stored"), ("lost2", "stored"), ("new", "new")}


def test_shards_on_disk_keep_their_place_in_the_split(spark) -> None:
    splits = {"/a": [{"name": "train", "shardLengths": ["2", "3", "4"]}], "/b": [{"name": "train", "numExamples": "7"}], "/c": [{"name": "test", "numExamples": "7"}]}
    manifests = spark.createDataFrame([(r, "dataset_info.json", json.dumps({"splits": s})) for r, s in splits.items()], "root string, file_name string, content string")
    assert {tuple(r) for r in tfds.split_size(manifests).collect()} == {("/a", 9, None), ("/b", 7, None), ("/c", None, "no train split")}
    on_disk = spark.createDataFrame([("/a", f"/a/{files.SHARD_PREFIX}0000{i}-of-00003", 1) for i in (0, 2)], FILES)
    assert sorted(tuple(r)[1:] for r in tfds.present_shards(manifests, on_disk).collect()) == [(0, 2, True, 0), (1, 3, False, 2), (2, 4, True, 5)]


def test_camera_samples_hold_the_latest_joint_state(spark) -> None:
    clocks = [("f", "hand", i, t) for i, t in enumerate((1.0, 2.0, 5.5))] + [("f", "hama1", 0, 9.0), ("g", "hand", 0, 3.0)]
    joints = spark.createDataFrame([("f", 0, 1_500_000_000), ("f", 1, 2_000_000_000), ("f", 2, 2_000_000_000)], "source_file string, msg_index bigint, timestamp_ns bigint")
    found = rs.sync_hold(spark.createDataFrame(clocks, "source_file string, clock string, idx bigint, seconds double"), joints).collect()
    assert {(r.source_file, r.idx): (r.joint_msg_index, r.lag_ns) for r in found} == {("f", 0): (None, None), ("f", 1): (2, 0), ("f", 2): (2, 3_500_000_000), ("g", 0): (None, None)}


def test_poses_and_forces_meet_the_segments_of_their_time(spark) -> None:
    segments = [("f", "2", None, 1.0, 3.0, True), ("f", "10", None, 2.0, 4.0, False), ("f", "2", "1", 1.0, 1.5, True)]
    bounds = rs.segment_boundaries(spark.createDataFrame(segments, "source_file string, segment_key string, child_key string, start_s double, end_s double, success boolean"))
    times = [0.5, 1.0, 2.5, 3.0, 4.0]
    poses = spark.createDataFrame([("f", "s", i, int(t * 1e9)) for i, t in enumerate(times)], "source_file string, sequence_name string, msg_index bigint, timestamp_ns bigint")
    found = {r.msg_index: (r.segment_key, r.success) for r in rs.label_by_segment(poses, bounds).collect()}
    assert found == {0: (None, None), 1: ("2", True), 2: ("2", True), 3: ("10", False), 4: (None, None)}
    forces = spark.createDataFrame([("f", 0, 1_400_000_000, (0.0, 3.0, 4.0)), ("f", 1, 3_500_000_000, (0.0, 0.0, 1.0))], "source_file string, msg_index bigint, timestamp_ns bigint, force struct<x:double,y:double,z:double>")
    ends = {(r.segment_key, r.child_key): r.force_norm for r in rs.force_at_grasp_end(bounds, forces).collect()}
    assert ends == {("2", None): 5.0, ("2", "1"): 5.0, ("10", None): 1.0}
