"""Values of jobs over small made-up recordings: resampling, topic formats, sound recordings, storage."""

from __future__ import annotations

import random

import pytest

from sensorlake.operators import files, ingest, reports, resampling
from sensorlake.operators import reassemble as rs
from sensorlake.plans import ingest as plans
from sensorlake.sources import warehouse as wh
from tests.compare import rows_of_spark

TABLES = {
    "h5_clocks": "source_file string, clock string, idx bigint, seconds double",
    "h5_arrays": "source_file string, array_path string, idx bigint, values array<double>",
    "h5_events": "source_file string, idx bigint, seconds double, x int, y int, polarity smallint",
    "h5_audio": "source_file string, topic string, first_sample bigint, itemsize int, channels int, pcm binary",
    "h5_segments": "source_file string, segment_key string, child_key string, start_s double, end_s double, success boolean",
}
STATE = "source_file string, topic string, msg_index bigint, timestamp_ns bigint, positions array<double>, position struct<x:double,y:double,z:double>, orientation struct<x:double,y:double,z:double,w:double>, linear struct<x:double,y:double,z:double>, force struct<x:double,y:double,z:double>"


def recordings(spark, **rows) -> dict:
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}


def test_resampling_holds_the_latest_value_over_any_gap(spark, monkeypatch) -> None:
    monkeypatch.setattr(resampling, "STEPS_PER_BLOCK", 3)
    draw, step = random.Random(5), resampling.STEP_NS
    rows = [
        (f, draw.choice(["robot_state/joint_state", "robot_state/end_effector", "robot_state/compensated_base_force_torque"]), i, draw.randrange(40) * step // 2, [float(i)], None, None, None, None)
        for f in "ab" for i in range(25)
    ]
    found = {(r.source_file, r.step_ns): (r.joint_positions, r.gripper_positions, r.position) for r in resampling.resample(spark.createDataFrame(rows, STATE)).collect()}

    def latest(file: str, topic: str, end: int) -> list[float] | None:
        own = [(r[3], r[2], r[4]) for r in rows if r[0] == file and r[1] == f"robot_state/{topic}" and r[3] < end]
        return max(own)[2] if own else None

    steps = {(r[0], r[3] // step * step) for r in rows}
    assert found == {(f, s): (latest(f, "joint_state", s + step), latest(f, "end_effector", s + step), None) for f, s in steps}


def test_steps_take_the_segment_they_begin_in(spark) -> None:
    segments = [("a", "10", None, 0.0, 0.3, True), ("a", "2", None, 0.1, 0.2, False), ("a", "2", "0", 0.0, 0.3, True)]
    steps = spark.createDataFrame([("a", s * resampling.STEP_NS) for s in range(4)], "source_file string, step_ns bigint")
    out = resampling.with_segments(steps, rs.segment_boundaries(spark.createDataFrame(segments, TABLES["h5_segments"]))).orderBy("step_ns")
    assert [(r.segment_key, r.success) for r in out.collect()] == [("10", True), ("2", False), ("10", True), (None, None)]


def test_known_event_bounds_give_the_same_windows(spark) -> None:
    events = [("a", 0, 1.0, 1, 1, 1), ("a", 1, 1.1, 2, 2, 0), ("a", 2, None, 3, 3, 1), ("b", 0, None, 1, 1, 1), (None, 0, 1.0, 1, 1, 1)]
    t = recordings(spark, h5_events=events)
    bounds, unread = rs.event_bounds(t["h5_events"]), t["h5_events"].where("false")
    assert rows_of_spark(rs.event_windows(t["h5_events"], bounds)) == rows_of_spark(rs.event_windows(t["h5_events"]))
    files_ = spark.createDataFrame([("a",), ("b",)], "source_file string")
    expected = lambda events, bounds: ingest.rs_expected_counts(
        t["h5_clocks"], t["h5_arrays"], events, t["h5_audio"], t["h5_segments"], files_, rs.available_sources(*t.values()), bounds=bounds
    )
    assert rows_of_spark(expected(unread, bounds)) == rows_of_spark(expected(t["h5_events"], None))


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Six files: a bad one before a sound one of equal name, a repeat after it, a stored, an empty and an incomplete one."""
    names = ["/r/1/x.h5", "/r/2/x.h5", "/r/3/x.h5", "/r/4/old.h5", "/r/5/none.h5", "/r/6/part.h5"]
    clocks = [(f, "pose", i, float(i)) for f in [*names[:4], names[5]] for i in range(3)]
    arrays = [(f, "robot_state/pose", i, [0.0] * (6 if f == names[0] and i == 1 else 7)) for f in names[:4] for i in range(3)]
    h5 = [(f.rpartition("/")[0], f, 10, "reassemble_" + f.rpartition("/")[2][:-3]) for f in names]
    h5_files = spark.createDataFrame(h5, "root string, source_file string, length bigint, sequence_name string")
    run = plans.new_run(spark, str(tmp_path_factory.mktemp("sound") / "wh"))
    tables, stored = recordings(spark, h5_clocks=clocks, h5_arrays=arrays), spark.createDataFrame([("reassemble_old",)], "sequence_name string")
    return run, h5_files, tables, stored, ingest.ingest_sound_recordings(run, h5_files, tables, None, stored).collect()


def test_one_bad_record_fails_its_recording_only(spark, sound) -> None:
    run, _, _, _, out = sound
    assert {r.source_file: (r.status, r.bad_records, r.robot_messages) for r in out} == {
        "/r/1/x.h5": ("failed", 2, 0),
        "/r/2/x.h5": ("ingested", 0, 3),
        "/r/3/x.h5": ("skipped", 0, 0),
        "/r/4/old.h5": ("skipped", 0, 0),
        "/r/5/none.h5": ("failed", 0, 0),
        "/r/6/part.h5": ("ingested", 0, 0),
    }
    rejects = wh.read_table(spark, run.warehouse, "rejects", wh.REJECTS_SCHEMA).collect()
    assert sorted((r.source_path, r.msg_index, r.error) for r in rejects) == [("/r/1/x.h5", i, "bad_width") for i in (1, 2)]
    assert sorted(r.source_path for r in wh.catalog(spark, run.warehouse).collect()) == ["/r/2/x.h5", "/r/6/part.h5"]
    assert wh.read_table(spark, run.warehouse, "topics", wh.TOPICS_SCHEMA).count() == 30


def test_a_second_run_over_sound_recordings_adds_nothing(spark, sound) -> None:
    run, h5_files, tables, stored, _ = sound
    again = ingest.ingest_sound_recordings(plans.new_run(spark, run.warehouse), h5_files, tables, None, stored)
    assert again.where("status = 'ingested'").count() == 0
    assert wh.catalog(spark, run.warehouse).count() == 2


def test_the_catalog_records_what_a_run_stored(spark, sound) -> None:
    run = sound[0]
    published = wh.catalog(spark, run.warehouse)
    size = {r.source_path: r.stored_bytes for r in published.collect()}
    assert size["/r/2/x.h5"] > 0 and size["/r/6/part.h5"] == 0
    outcomes = spark.createDataFrame([("reassemble", "ingested", 10), ("reassemble", "skipped", 90), ("mml", "ingested", 5)], "dataset_id string, status string, local_bytes bigint")
    found = {r.dataset_id: tuple(r)[1:] for r in reports.storage_report(outcomes, published).collect()}
    total = size["/r/2/x.h5"]
    assert found == {"reassemble": (1, 10, total, 10 / total, max(0.0, (1 - total / 10) * 100)), "mml": (1, 5, 0, None, None)}


def test_datasets_by_folder_name(spark) -> None:
    roots = ["/d/droid_lab", "/d/fractal_x", "/d/mml", "/d/Droid_1", "/d/notes_1"]
    out = files.named_format(spark.createDataFrame([(r,) for r in roots], "root string")).collect()
    assert [{r.root: r.dataset_id for r in out}[r] for r in roots] == ["droid", "fractal_rt1", "mml", "Droid", "notes"]
