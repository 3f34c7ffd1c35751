"""Messages, videos and frames of step tables, from small made-up episodes."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import droid

CAMERA = droid.CAMERAS[0]


def test_step_rows_become_poses_joints_and_grippers(spark, sf01) -> None:
    steps = spark.read.parquet(f"{sf01}/droid_steps.parquet")
    own_name = F.concat_ws("/", "source_path", "episode_index")  # files of different folders share names
    staged = droid.staged_steps(steps).withColumn("sequence_name", own_name).cache()
    rows = {(r.sequence_name, r.msg_index): r for r in staged.collect()}
    assert rows
    for r in droid.pose_messages(staged).collect():
        given = rows[r.sequence_name, r.msg_index][droid.pose_column(r.topic)]
        ok = given is not None and len(given) == 6
        x, y, z, *angles = given if ok else [0.0] * 6
        (ca, sa), (cb, sb), (cc, sc) = ((math.cos(a / 2), math.sin(a / 2)) for a in angles)
        want = (sa * cb * cc - ca * sb * sc, ca * sb * cc + sa * cb * sc, ca * cb * sc - sa * sb * cc, ca * cb * cc + sa * sb * sc)
        assert r.malformed == (not ok) and tuple(r.data.position) == (x, y, z)
        sign = 1 if sum(a * b for a, b in zip(want, r.data.orientation)) > 0 else -1
        assert tuple(r.data.orientation) == pytest.approx([sign * q for q in want], abs=1e-9)
    for r in droid.joint_state_messages(staged).collect():
        positions, velocities = droid.JOINT_TOPICS[r.topic]
        given = rows[r.sequence_name, r.msg_index]
        want = given[positions] or []
        assert r.data.positions == want and r.data.efforts == [0.0] * len(want)
        assert r.data.names == (droid.JOINT_NAMES if want else [])
        assert r.data.velocities == ((velocities and given[velocities]) or [0.0] * len(want))
    for r in droid.end_effector_messages(staged).collect():
        positions, velocities = droid.END_EFFECTOR_TOPICS[r.topic]
        given = rows[r.sequence_name, r.msg_index]
        listed = lambda v: v if isinstance(v, list) else [v]
        want = listed(given[positions])
        assert r.data.positions == want and len(r.data.efforts) == len(want) and not any(r.data.efforts)
        assert r.data.velocities == (listed(given[velocities]) if velocities else [0.0])
    assert droid.pose_messages(staged).count() == len(rows) * len(droid.POSE_TOPICS)
    staged.unpersist()


def test_videos_of_the_own_chunk_win(spark) -> None:
    files = [f"/r/data/own/{n}.parquet" for n in "abc"]
    steps = spark.createDataFrame([(p,) for p in [*files, *files, "/r/meta/a.parquet"]], "source_path string")
    clip = lambda chunk, name, root="/r": f"{root}/videos/{CAMERA}/{chunk}/{name}.mp4"
    clips = [clip("aaa", "a"), clip("own", "a"), clip("ccc", "b"), clip("bbb", "b"), clip("own", "c", "/other"), f"/r/{CAMERA}/own/c.mp4"]
    frames = spark.createDataFrame([(p,) for p in clips * 2], "video_path string")
    found = {(r.source_path, r.camera): r.video_path for r in droid.match_videos(steps, frames).collect()}
    assert len(found) == 3 * len(droid.CAMERAS)
    want = {"a": clip("own", "a"), "b": clip("bbb", "b")}
    assert {k: v for k, v in found.items() if v} == {(f"/r/data/own/{n}.parquet", CAMERA): v for n, v in want.items()}


def test_episodes_take_their_frames_from_the_start_of_their_file(spark) -> None:
    data, clip = "/r/data/chunk-000/a.parquet", f"/r/videos/{CAMERA}/chunk-000/a.mp4"
    # Rows of two episodes; the file's first row has no episode, and the video ends before the second episode does.
    rows = [(data, None, 0, 100, 0.0)] + [(data, 0, i, 101 + i, i / 10) for i in range(3)] + [(data, 1, 3 + i, 104 + i, i / 10) for i in range(3)]
    steps = spark.createDataFrame(rows, "source_path string, episode_index bigint, row_index bigint, index bigint, timestamp double")
    frames = spark.createDataFrame([(clip, i, bytes([i])) for i in range(6)], "video_path string, frame_idx bigint, image binary")
    found = droid.align_episode_frames(steps, frames)
    got = Counter((r.sequence_name, r.camera, r.msg_index, r.frame_idx, r.timestamp_ns, bytes(r.image)) for r in found.collect())
    want = [("droid_a_ep0", k, 1 + k) for k in range(3)] + [("droid_a_ep1", k, 4 + k) for k in range(2)]
    assert got == Counter((name, CAMERA, k, f, k * 100_000_000, bytes([f])) for name, k, f in want)


def test_episode_heads_stand_for_all_steps(spark) -> None:
    a, b = "/r/data/chunk-000/a.parquet", "/r/data/chunk-000/b.parquet"
    # Made-up rows out of order: one without an episode, repeated ones, an episode without row numbers, a file that holds no data.
    rows = [(a, 0, 2, 12, "late", True), (a, 0, 1, 11, None, None), (a, 0, 1, 11, None, None), (a, None, 0, 10, "none", True)]
    rows += [(a, 1, 3, 13, "next", True), (b, 0, None, None, "lost", True), ("/r/meta/a.parquet", 0, 0, 0, "meta", True), (None, 0, 0, 0, "no file", True)]
    steps = spark.createDataFrame(rows, "source_path string, episode_index bigint, row_index bigint, index bigint, language_instruction string, is_episode_successful boolean")
    steps = steps.withColumns({c: F.lit(c) for c in droid.METADATA_COLUMNS[1:]})
    heads = droid.episode_heads(steps)
    same = lambda now, was: Counter(now.collect()) == Counter(was.collect())
    assert heads.count() == 4
    assert same(droid.discover_episodes(heads, F.sum("rows")), droid.discover_episodes(steps))
    assert same(droid.episode_metadata(heads), droid.episode_metadata(steps))
    assert same(droid.first_frames(heads), droid.first_frames(steps))
