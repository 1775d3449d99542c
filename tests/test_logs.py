"""Driver and executor log rules on a few lines made up for the test."""

from __future__ import annotations

import pytest

from runlens.operators import logs as ops
from runlens.plans import logs as plans
from runlens.sources import logs as src
from runlens.sources.tables import LOG_LINES

T0 = 1_769_918_400_000  # 2026-02-01 04:00:00 UTC in epoch millis

LINES = [
    "INFO Job 4 failed: count at Check.scala:9, took 31 ms",
    "INFO Job 5 finished: count at Check.scala:9, took 2.5 s",
    "INFO ShuffleMapStage 9 (join at Orders.scala:3) finished in 900 ms",
    "INFO ResultStage 8 (count at Check.scala:9) failed in 1.25 s",
    "WARN GC overhead in pool 17",
    "WARN GC overhead in pool 230",
    "ERROR Rate exceeded while listing part 6",
]


def session(spark, messages, stream="abc-driver"):
    rows = [(str(i), T0 + i * 1000, T0 + i * 1000, "/etl/sessions/output", stream, i, m)
            for i, m in enumerate(messages)]
    return src.session_lines(spark.createDataFrame(rows, LOG_LINES))


def test_jobs_and_stages_with_outcome_and_seconds(spark):
    s = session(spark, LINES)
    assert {(r["job"], r["outcome"], r["duration_s"]) for r in ops.job_lines(s).collect()} == {(4, "failed", 0.031), (5, "finished", 2.5)}
    slowest = ops.slowest_stages(ops.stage_lines(s)).orderBy("rank").collect()
    assert [r["label"] for r in slowest] == ["ResultStage 8 (count at Check.scala:9)", "ShuffleMapStage 9 (join at Orders.scala:3)"]


def test_lines_that_differ_in_digits_are_one_signature(spark):
    s = session(spark, LINES)
    found = {r["signature"]: (r["count"], r["example"]) for r in ops.error_signatures(ops.signature_lines(s)).collect()}
    assert found == {"WARN GC overhead in pool #": (2, LINES[4]), "ERROR Rate exceeded while listing part #": (1, LINES[6])}
    counts = {r["signal"]: r["count"] for r in ops.signal_counts(ops.signal_lines(s)).collect()}
    assert counts == {"gc_pressure": 2, "throttling": 1}


@pytest.mark.parametrize("line,level", [("INFO saw ERROR", "INFO"), ("WARNING x", None), ("FATAL y", None)])
def test_level_rule(spark, line, level):
    assert session(spark, [line]).collect()[0]["level"] == level


@pytest.mark.parametrize("line,signal", [
    ("Full GC (Allocation Failure)", "gc_pressure"),
    ("Removing executor 3 with no recent heartbeats", "lost_executor"),
    ("Rate exceeded for GetPartitions", "throttling"),
    ("building BloomFilter", "out_of_memory"),
    ("CONTAINER KILLED for exceeding limits of MEMORY", "out_of_memory"),
    ("\u017fpilling sort data", "disk_spill"),  # the long s equals s when case is ignored
])
def test_signal_rules(spark, line, signal):
    assert ops.signal_lines(session(spark, [line])).collect()[0]["signal"] == signal


def test_lines_without_trouble_show_no_signal(spark):
    quiet = ["INFO Added broadcast_1_piece0 in memory", "caf\u00e9 opened", "", None]
    assert ops.signal_lines(session(spark, quiet)).count() == 0


def test_session_report_reads_each_plain_line_once(spark, tmp_path, monkeypatch):
    plain = ["INFO Added broadcast_1_piece0 in memory", "", None]
    rows = [(f"a{i}", T0 + i, T0, "/etl/sessions/output", "abc-driver", i, m) for i, m in enumerate(LINES + plain)]
    rows += rows[:2] + [("b0", T0, T0, "/etl/sessions/output", "quiet-exec-1", 0, None)]
    spark.createDataFrame(rows, LOG_LINES).write.parquet(str(tmp_path / "log_lines.parquet"))
    given = {}
    for name in ("job_lines", "stage_lines", "signature_lines", "signal_lines"):
        def counted(lines, name=name, extract=getattr(ops, name)):
            given[name] = lines.count()
            return extract(lines)
        monkeypatch.setattr(ops, name, counted)

    report = plans.session_log_report(spark, str(tmp_path), str(tmp_path / "out")).orderBy("session_uuid").collect()

    assert set(given.values()) == {len(LINES)}
    assert [tuple(r) for r in report] == [("abc", 10, 1, 2, 2, 1, 2, 1, 2, 3, 1.25), ("quiet", 1, 0, 0, 0, 0, 0, 0, 0, 0, None)]
    written = {t: spark.read.parquet(str(tmp_path / "out" / t)).count()
               for t in ("session_lines", "jobs", "stages", "error_signatures", "signals")}
    assert written == {"session_lines": 11, "jobs": 2, "stages": 2, "error_signatures": 2, "signals": 3}


def test_a_line_without_trouble_is_cleaned_once_to_be_searched(spark):
    lines = src.session_lines(spark.createDataFrame([], LOG_LINES), distinct=False)
    plan = ops.signal_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    search = plan.split("Filter", 1)[1].split("CASE WHEN", 1)[1].split(" THEN ", 1)[0]
    assert search.count("regexp_replace") == 1


def test_milliseconds_and_bad_numbers(spark):
    s = session(spark, ["ResultStage 1 (x) finished in 57 ms", "Job 3 finished: a, took 1.2.3 s"])
    assert ops.stage_lines(s).collect()[0]["duration_s"] == pytest.approx(0.057)
    assert ops.job_lines(s).collect()[0]["duration_s"] is None


def test_trailing_newlines_and_null_message(spark):
    rows = session(spark, ["WARN a\n\n", None]).orderBy("seq").collect()
    assert rows[0]["message"] == "WARN a" and rows[1]["message"] == ""


def test_session_uuid_and_positions(spark):
    raw = [(str(i), T0 + (10 - i) * 1000, T0, "/etl/sessions/output", f"uuid-1-exec-{i % 2 + 1}", i, f"line {i}")
           for i in range(10)]
    df = spark.createDataFrame(raw + raw[:3], LOG_LINES)
    scan = src.session_log_scan(df, bucket_seconds=2).orderBy("pos").collect()
    assert [r["pos"] for r in scan] == list(range(1, 11))
    assert {r["session_uuid"] for r in scan} == {"uuid-1"}
    assert [r["event_id"] for r in scan] == [str(i) for i in range(9, -1, -1)]


def test_stream_positions_match_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = [(str(i), T0 + (i * 7919) % 50_000, T0, "g", f"s{i % 3}", i % 5, "m") for i in range(300)]
    df = spark.createDataFrame(raw, LOG_LINES)
    got = {r["event_id"]: r["pos"] for r in src.log_stream_scan(df, bucket_seconds=3).collect()}
    w = Window.partitionBy("log_group", "log_stream").orderBy("event_time_ms", "seq", "event_id")
    want = {r["event_id"]: r["p"] for r in df.select("event_id", F.row_number().over(w).alias("p")).collect()}
    assert got == want


def test_stream_positions_of_copies_and_nulls(spark):
    raw = [("b", T0 + 5, T0, "g", "s", 1, None), ("a", T0 + 5, T0, "g", "s", 1, "x"), ("c", T0 + 90_000, T0, "g", "s", 0, ""),
           ("d", T0, T0, "g", None, 0, "a line without a stream has no position")]
    found = src.log_stream_scan(spark.createDataFrame(raw + raw[:3], LOG_LINES)).orderBy("pos").collect()
    assert [(r["pos"], r["event_id"], r["message"]) for r in found] == [(1, "a", "x"), (2, "b", None), (3, "c", "")]


def test_ids_of_a_group_are_told_apart_and_counted_after_one_shuffle(spark):
    scan = src.log_stream_scan(spark.createDataFrame([], LOG_LINES))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    # the lines, their ids, the sizes of groups by stream, and the offsets to meet the lines
    assert plan.count("Exchange hashpartitioning") == 4


def test_contains_join_matches_substrings(spark):
    streams = spark.createDataFrame([("g", "ab-x-driver"), ("g", "zz"), ("g", "xab")], "log_group string, log_stream string")
    pats = spark.createDataFrame([("ab",), ("x",)], "session_uuid string")
    got = sorted((r["log_stream"], r["session_uuid"]) for r in src.contains_join(streams, "log_stream", pats,
                                                                                  "session_uuid").collect())
    assert got == [("ab-x-driver", "ab"), ("ab-x-driver", "x"), ("xab", "ab"), ("xab", "x")]
