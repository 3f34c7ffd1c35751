"""Raw step files whose columns and types differ."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from sensorlake.operators import ingest
from sensorlake.plans import ingest as plans
from sensorlake.sources import step_files
from sensorlake.sources import warehouse as wh


def test_step_files_of_several_schemas_and_a_broken_one(spark, tmp_path) -> None:
    folder = tmp_path / "meta é+ x"  # the root's own name doesn't count
    base = {"episode_index": [1, 1, None], "timestamp": [0.0, 0.5, 1.0], "action.cartesian_velocity": [[1.0] * 6] * 3}
    files = {
        "data/a.parquet": pa.table(base),
        "data/b.parquet": pa.table({"episode_index": pa.array([1, 2], pa.int32()), "timestamp": pa.array([0.25, 1.5], pa.float32())}),
        "data/c.parquet": pa.table({"episode_index": ["7", "x"], "timestamp": [["no number"], []], "reward": [1, 2]}),
        "more/a.parquet": pa.table(base),
        "meta/tasks.parquet": pa.table({"task": ["none"]}),
        "data/._a.parquet": pa.table(base),
    }
    for name, table in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / name)
    whole = (folder / "data/a.parquet").read_bytes()
    (folder / "data/cut.parquet").write_bytes(whole[: len(whole) // 2])
    (folder / "data/text.parquet").write_text("no table")

    run = plans.new_run(spark, str(tmp_path / "wh"))
    found = {r.source_path.removeprefix(f"{folder}/"): tuple(r)[1:] for r in ingest.ingest_step_files(run, str(folder)).collect()}
    assert {k: v[:3] for k, v in found.items()} == {
        "data/a.parquet": ("read", 1, 1),
        "data/b.parquet": ("read", 2, 2),
        "data/c.parquet": ("read", 1, 1),
        "data/cut.parquet": ("unreadable", 0, 0),
        "data/text.parquet": ("unreadable", 0, 0),
        "more/a.parquet": ("read", 1, 0),
    }
    assert {k: v[3] for k, v in found.items()} == {"data/a.parquet": 2, "data/b.parquet": 0, "data/c.parquet": 1, "data/cut.parquet": 0, "data/text.parquet": 0, "more/a.parquet": 0}
    topics = wh.read_table(spark, run.warehouse, "topics", wh.TOPICS_SCHEMA).where("sequence_name = 'droid_a_ep1'").collect()
    assert Counter(t.status for t in topics) == {"complete": 1, "missing_source": 16, "empty": 3}
    log = wh.read_table(spark, run.warehouse, "ingest_log", wh.LOG_SCHEMA).where("status = 'failed'").collect()
    assert sorted(r.source_path.rpartition("/")[2] for r in log) == ["cut.parquet", "text.parquet"] and all(r.error for r in log)

    rows = step_files.read_step_files(spark, step_files.list_step_files(spark, str(folder))).collect()
    assert sorted(r.timestamp for r in rows if r.source_path.endswith("data/b.parquet")) == [0.25, 1.5]
    assert step_files.read_step_files(spark, step_files.list_step_files(spark, str(folder)).limit(0)).count() == 0


def test_a_skipped_file_takes_no_topic_from_one_of_the_same_name(spark, tmp_path) -> None:
    whole = {"episode_index": [1, 1], "timestamp": [0.0, 0.5], "action.cartesian_velocity": [[1.0] * 6] * 2}
    for name, table in {"a/x.parquet": whole, "b/x.parquet": {c: whole[c] for c in ("episode_index", "timestamp")}}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        pq.write_table(pa.table(table), tmp_path / "in" / name)
    found = ingest.ingest_step_files(plans.new_run(spark, str(tmp_path / "wh")), str(tmp_path / "in")).collect()
    assert sorted((r.source_path[-11:], r.ingested, r.messages) for r in found) == [("a/x.parquet", 1, 2), ("b/x.parquet", 0, 0)]


def test_paths_below_a_folder_when_planned_at_the_same_time(spark) -> None:
    folder = "/tmp/some folder/with steps"
    paths = spark.createDataFrame([(f"{folder}/meta/x",)], "source_path string").select(step_files.path_below("file:" + folder))
    with ThreadPoolExecutor(8) as pool:
        assert set(pool.map(lambda n: paths.limit(n).first()[0], range(1, 65))) == {"/meta/x"}
