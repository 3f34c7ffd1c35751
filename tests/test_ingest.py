"""End-to-end ingest behavior: re-runs write nothing, stopped runs stay hidden, the stream equals a batch run."""

from __future__ import annotations

import dataclasses
import uuid
from collections import Counter
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from sensorlake.operators import droid, ingest, reassemble
from sensorlake.plans import ingest as plans
from sensorlake.sources import warehouse as wh


def step_tables(spark, folder):
    return plans.load_tables(spark, folder, ["recording_files", "droid_steps", "video_frames", "stored_sequences"])


def run_droid(spark, t, warehouse, stop_after_writes=None):
    run = plans.new_run(spark, warehouse, stop_after_writes)
    return run, ingest.ingest_step_tables(run, t["droid_steps"], t["video_frames"], t["recording_files"], t["stored_sequences"])


def test_second_run_writes_nothing(spark, sf01, tmp_path) -> None:
    t = step_tables(spark, sf01)
    warehouse = str(tmp_path / "wh")
    _, first = run_droid(spark, t, warehouse)
    first_rows = first.collect()
    ingested = [r["sequence_name"] for r in first_rows if r["status"] == "ingested"]
    assert ingested and len(set(ingested)) == len(ingested)
    for r in first_rows:
        if r["status"] == "ingested":
            assert r["message_count"] >= 17 * r["rows"] and r["topic_count"] == 20
    _, second = run_droid(spark, t, warehouse)
    assert {r["status"] for r in second.collect()} == {"skipped"}
    assert wh.catalog(spark, warehouse).select("sequence_name").distinct().count() == len(ingested)


def test_stored_and_duplicate_names_are_skipped(spark, sf01, tmp_path) -> None:
    t = step_tables(spark, sf01)
    _, out = run_droid(spark, t, str(tmp_path / "wh"))
    stored = {r["sequence_name"] for r in t["stored_sequences"].collect()}
    rows = out.collect()
    for r in rows:
        if r["sequence_name"] in stored:
            assert r["status"] == "skipped"
    names = [r["sequence_name"] for r in rows if r["status"] == "ingested"]
    assert len(names) == len(set(names))


def test_stream_takes_all_arrived_listings_at_once(spark, tmp_path) -> None:
    from sensorlake.sources.step_files import TYPES, staged_name
    from sensorlake.streaming import ingest as stream

    columns = [F.lit(1).cast(kind).alias(staged_name(name)) if kind == "bigint" else F.lit(None).cast(kind).alias(staged_name(name)) for name, kind in TYPES.items()]
    paths = [f"/r/data/c/{name}.parquet" for name in "abc"]
    steps = spark.createDataFrame([(p, i) for p in paths for i in range(2)], "source_path string, row_index bigint").select("*", *columns)
    for n, path in enumerate(paths):
        row = spark.createDataFrame([(n, "/r", path, 10)], "file_id bigint, root string, path string, length bigint")
        row.coalesce(1).write.mode("append").parquet(str(tmp_path / "listing"))
    frames = spark.createDataFrame([], "video_path string, frame_idx bigint, frame_time double, image binary")
    warehouse = str(tmp_path / "wh")
    stream.ingest_new_step_files(spark, str(tmp_path / "listing"), steps, frames, spark.createDataFrame([], "sequence_name string"), warehouse)
    assert wh.catalog(spark, warehouse).count() == 3
    assert wh.journal(spark, warehouse).where("event = 'start'").count() == 1
    staged = spark.read.option("recursiveFileLookup", True).parquet(f"{warehouse}/staging/droid_staged")
    assert staged.count() == 6 and "language_instruction" not in staged.columns  # what no message holds isn't staged


def test_shard_ingest_has_one_row_per_record_and_roots_from_the_listing(spark, data_dir, tmp_path) -> None:
    folder = str(data_dir / "sf0.1")
    t = plans.load_tables(spark, folder)
    run = plans.new_run(spark, str(tmp_path / "wh"))
    out = ingest.ingest_shards(run, t["rt1_episodes"], t["tfds_manifests"], t["recording_files"], t["stored_sequences"])
    records = t["rt1_episodes"].select("shard_path", "record_ordinal").distinct().count()
    assert out.count() == records
    assert out.select("shard_path", "episode_index").distinct().count() == records
    listed_roots = {r["root"] for r in t["recording_files"].collect()}
    assert {r["root"] for r in out.collect()} <= listed_roots


def test_changed_sources_replace_stored_episodes(spark, sf01, tmp_path) -> None:
    columns = spark.read.parquet(f"{sf01}/droid_steps.parquet").schema
    day = lambda n: datetime(2026, 3, n)
    listing = lambda **days: spark.createDataFrame(
        [("/r", f"/r/data/chunk-000/{k}.parquet", 10, day(n)) for k, n in days.items()], "root string, path string, length bigint, modified timestamp"
    )

    def steps(**rows):
        places = spark.createDataFrame([(f"/r/data/chunk-000/{k}.parquet", i) for k, n in rows.items() for i in range(n)], "source_path string, row_index bigint")
        others = {c.name: F.lit(0 if c.name == "episode_index" else None).cast(c.dataType) for c in columns if c.name not in places.columns}
        return places.withColumns(others)

    frames = spark.createDataFrame([], "video_path string, frame_idx bigint, frame_time double, image binary")
    warehouse = str(tmp_path / "wh")
    stored = [(f"droid_{k}_ep0", day(n), 5) for k, n in {"a": 2, "b": 2, "gone": 2}.items()]
    wh.import_entries(spark, warehouse, spark.createDataFrame(stored, "sequence_name string, stored_at timestamp, stored_bytes bigint"), "droid", "old")

    def refresh(rows, files) -> dict[str, tuple]:
        run = plans.new_run(spark, warehouse)
        out = ingest.refresh_step_tables(run, rows, frames, files).collect()
        return {r.sequence_name.split("_")[1]: (r.action, r.message_count) for r in out}

    velocities = lambda: Counter(r.sequence_name for r in wh.visible_messages(spark, warehouse, "Velocity").collect())
    rows, files = steps(a=2, b=3, c=4, d=1), listing(a=1, b=3, c=1)
    assert refresh(rows, files) == {"a": ("kept", None), "b": ("replaced", 51), "c": ("new", 68), "d": ("new", 17), "gone": ("orphaned", None)}
    assert velocities() == {"droid_b_ep0": 3, "droid_c_ep0": 4, "droid_d_ep0": 1}
    before = wh.catalog(spark, warehouse).select("sequence_name", "run_id", "stored_at").collect()
    assert {a for a, _ in refresh(rows, files).values()} == {"kept", "orphaned"}
    assert sorted(before) == sorted(wh.catalog(spark, warehouse).select("sequence_name", "run_id", "stored_at").collect())
    later = spark.createDataFrame([("/r", "/r/data/chunk-000/c.parquet", 10, datetime(2100, 1, 1))], files.schema)
    half = dataclasses.replace(plans.new_run(spark, warehouse), stop_after_writes=8)
    with pytest.raises(ingest.IngestStopped):
        ingest.refresh_step_tables(half, steps(c=6), frames, later)
    assert velocities()["droid_c_ep0"] == 4
    assert refresh(steps(c=6), later)["c"] == ("replaced", 102)
    assert velocities() == {"droid_b_ep0": 3, "droid_c_ep0": 6, "droid_d_ep0": 1}


def test_outcomes_of_a_whole_run_are_read_from_its_log(spark, sf01, tmp_path) -> None:
    out = plans.ingest_everything(spark, sf01, plans.new_run(spark, str(tmp_path / "wh")))
    files = out.inputFiles()
    assert out.count() > 0 and files and all(str(tmp_path) in path for path in files)


def test_shard_messages_read_their_own_step_values_and_no_listing(spark, sf01, tmp_path, monkeypatch) -> None:
    t = plans.load_tables(spark, sf01)
    planned = {}

    def keep(run, writes, dataset_id) -> None:
        planned.update(writes)
        raise ingest.IngestStopped("only the plans are looked at")

    monkeypatch.setattr(ingest.Run, "write_all", keep)
    with pytest.raises(ingest.IngestStopped):
        ingest.ingest_shards(plans.new_run(spark, str(tmp_path / "wh")), t["rt1_episodes"], t["tfds_manifests"], t["recording_files"], t["stored_sequences"])
    assert len(planned) == 13
    for messages in planned.values():
        assert not [path for path in messages.inputFiles() if "recording_files" in path or "tfds_manifests" in path]
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = planned["Vector2d"]._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "base_displacement_vector" in plan and "workspace_bounds" not in plan


def test_recordings_are_searched_once_for_sources_and_bad_rows(spark, sf01, tmp_path, monkeypatch) -> None:
    t = plans.load_tables(spark, sf01)
    t["h5_arrays"] = t["h5_arrays"].where("array_path != 'robot_state/pose' or idx < 2")  # made up: poses end early
    searched, read = Counter(), {}

    def counted(name):
        whole = getattr(reassemble, name)
        monkeypatch.setattr(reassemble, name, lambda *args: (searched.update([name]), whole(*args))[1])

    counted("available_sources")
    counted("first_bad_rows")
    whole = wh.write_table
    monkeypatch.setattr(wh, "write_table", lambda warehouse, name, rows, *args: (read.update({name: rows.inputFiles()}), whole(warehouse, name, rows, *args))[1])
    warehouse = str(tmp_path / "wh")
    files = ingest.recording_file_table(t["recording_files"])
    ingest.ingest_recordings(plans.new_run(spark, warehouse), files, t, t["video_frames"], spark.createDataFrame([], "sequence_name string"))
    assert searched == {"available_sources": 1, "first_bad_rows": 1}
    rejected = {tuple(r) for r in wh.read_table(spark, warehouse, "rejects", wh.REJECTS_SCHEMA).select("sequence_name", "topic").distinct().collect()}
    topics = wh.read_table(spark, warehouse, "topics", wh.TOPICS_SCHEMA)
    assert rejected and rejected == {tuple(r) for r in topics.where("status = 'write_error'").select("sequence_name", "topic").collect()}
    assert any("/rejects/" in path for path in read["topics"])
