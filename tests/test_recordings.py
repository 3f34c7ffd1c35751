"""Event windows, audio chunks and segments on small made-up recordings, plus round-trip laws on the tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sensorlake.operators import reassemble as rs
from sensorlake.plans import reassemble as plans

W = rs.WINDOW_NS


def events_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, idx bigint, seconds double, x int, y int, polarity smallint")


def test_event_windows_keep_empty_windows_and_source_order(spark) -> None:
    # Made-up events: a gap of two empty windows and one event out of time order.
    rows = [
        ("f", 0, 10.000, 1, 1, 1),
        ("f", 1, 10.010, 2, 2, 0),
        ("f", 2, 10.005, 3, 3, 1),
        ("f", 3, 10.120, 4, 4, 0),
    ]
    got = {r["window_index"]: r for r in rs.event_windows(events_df(spark, rows)).collect()}
    t0 = 10_000_000_000
    assert sorted(got) == [0, 1, 2, 3]
    assert [(e["x"], e["dt_ns"]) for e in got[0]["events"]] == [(1, 0), (2, 10_000_000), (3, 5_000_000)]
    assert got[0]["timestamp_ns"] == t0 + 5_000_000  # last event in source order, not the latest time
    assert got[1]["events"] == [] and got[1]["timestamp_ns"] == t0 + 2 * W
    assert got[3]["t_start_ns"] == t0 + 3 * W and got[3]["timestamp_ns"] == t0 + 120_000_000


def test_unpack_inverts_windows(spark, sf01) -> None:
    events = spark.read.parquet(f"{sf01}/h5_events.parquet")
    back = plans.unpack_events(spark, sf01).select("source_file", "t_ns", "x", "y", "polarity")
    direct = events.select("source_file", rs.seconds_to_ns_rounded(F.col("seconds")).alias("t_ns"), "x", "y", "polarity")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, direct.collect()))


def test_audio_chunks_concatenate_to_the_track(spark) -> None:
    # Made-up track: 2-byte mono samples in three blocks, chunks of at most 5 samples.
    blocks = [("f", "hand_audio", 0, 2, 1, bytes(range(0, 14))), ("f", "hand_audio", 7, 2, 1, bytes(range(14, 20))),
              ("f", "hand_audio", 10, 2, 1, bytes(range(20, 26)))]
    audio = spark.createDataFrame(blocks, "source_file string, topic string, first_sample bigint, itemsize int, channels int, pcm binary")
    clocks = spark.createDataFrame([("f", "hand", 0, 100.0), ("f", "hand", 1, 101.3)], "source_file string, clock string, idx bigint, seconds double")
    chunks = sorted(rs.chunk_audio(audio, clocks, max_chunk_bytes=10).collect(), key=lambda r: r["chunk_index"])
    assert [r["n_samples"] for r in chunks] == [5, 5, 3]
    assert b"".join(bytes(r["data"]) for r in chunks) == bytes(range(26))
    assert chunks[1]["timestamp_ns"] == int((100.0 + (5 / 13) * 1.3) * 1e9)
    counts = rs.chunk_counts(audio, clocks, max_chunk_bytes=10).collect()
    assert [r["n"] for r in counts] == [3]
    no_clock = clocks.where("clock = 'other'")
    assert rs.chunk_audio(audio, no_clock, max_chunk_bytes=10).count() == 0


def test_segments_numeric_order_and_dropped_parents(spark) -> None:
    # Made-up segments: keys as text, one parent without an end, whose child goes with it.
    rows = [
        ("f", "10", None, 5.0, 6.0, True),
        ("f", "2", None, 1.0, 2.0, False),
        ("f", "2", "10", 1.5, 1.8, True),
        ("f", "2", "3", 1.1, 1.2, None),
        ("f", "3", None, 3.0, None, True),
        ("f", "3", "1", 3.1, 3.2, True),
    ]
    segs = spark.createDataFrame(rows, "source_file string, segment_key string, child_key string, start_s double, end_s double, success boolean")
    out = sorted(rs.segment_boundaries(segs).collect(), key=lambda r: r["msg_index"])
    keys = [(r["segment_key"], r["child_key"], r["boundary"]) for r in out]
    assert keys == [("2", None, "start"), ("2", None, "end"), ("2", "10", "start"), ("2", "10", "end"),
                    ("10", None, "start"), ("10", None, "end")]
    assert [r["is_terminal"] for r in out] == [False, True] * 3
    assert out[2]["parent_action"] == "grasp" and out[0]["parent_action"] is None


def test_windows_meet_events_by_blocks_of_time(spark) -> None:
    # Made-up events over five seconds, so that the first time has to reach other blocks than its own.
    times = [7.0 + i * 0.4321 for i in range(12)]
    rows = [("f", i, t, 1, 1, 1) for i, t in enumerate(times)] + [("f", 99, None, 1, 1, 1), ("g", 0, 3.0, 1, 1, 1)]
    got = rs.event_windows(events_df(spark, rows)).where(F.size("events") > 0).collect()
    want = {("f", (round(t * 1e9) - 7_000_000_000) // W) for t in times} | {("g", 0)}
    assert {(r.source_file, r.window_index) for r in got} == want


def test_lit_pixels_mix_polarities_and_bad_windows_give_an_error(spark) -> None:
    rows = [("f", 0, 1.0, 5, 6, 0), ("f", 1, 1.001, 5, 6, 1), ("f", 2, 1.002, 7, 6, 1), ("f", 3, 1.040, 1, 1, 1), ("f", 4, 1.041, 9999, 1, 1)]
    found = {(r.window_index, r.x, r.y, r.red, r.green, r.blue, r.error) for r in rs.rasterize_events(events_df(spark, rows)).collect()}
    assert found == {(0, 5, 6, 255, 255, 0, None), (0, 7, 6, 0, 255, 0, None), (1, None, None, None, None, None, "invalid event")}
