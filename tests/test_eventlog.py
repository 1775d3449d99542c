"""Event-log analyses on lines made up for the test and on the log of a real local Spark job."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

from runlens.operators import eventlog as ops
from runlens.sources import eventlog as src
from runlens.sources.tables import EVENTLOG_LINES

APP = "app-1"
PATH = f"/logs/eventlog_v2_{APP}/events_1_{APP}"


def lines(spark, events, path=PATH):
    rows = [(path, i, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, EVENTLOG_LINES)


def task(stage, tid, run, ok=True, executor="1"):
    return {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
            "Task End Reason": {"Reason": "Success" if ok else "ExceptionFailure"},
            "Task Info": {"Task ID": tid, "Executor ID": executor},
            "Task Metrics": {"Executor Run Time": run, "JVM GC Time": 1,
                             "Shuffle Read Metrics": {"Remote Bytes Read": 2, "Local Bytes Read": 3}}}


def test_unfinished_application_and_bad_line(spark):
    ev = [{"Event": "SparkListenerLogStart", "Spark Version": "4.1.2"},
          {"Event": "SparkListenerApplicationStart", "App Name": "n", "User": "u", "Timestamp": 1000},
          task(0, 1, 10), task(0, 2, 30, ok=False), '{"Event":"SparkListenerTaskEnd","Stage ID":0']
    parsed = src.parse_events(lines(spark, ev))
    app = ops.applications(parsed.where("is_event")).collect()[0]
    assert (app["finished"], app["end_time"], app["tasks"], app["failed_tasks"]) == (False, None, 2, 1)
    counts = ops.ingest_counts(parsed).collect()[0]
    assert (counts["lines"], counts["events"], counts["bad_lines"], counts["task_end"]) == (5, 4, 1, 2)


def test_stage_median_and_skew(spark):
    ev = [task(3, i, r) for i, r in enumerate([10, 20, 30, 100])] + [task(3, 9, 500, ok=False)]
    row = ops.stage_skew(src.events(lines(spark, ev))).collect()[0]
    assert (row["tasks"], row["failed_tasks"], row["max_task_ms"], row["median_task_ms"]) == (5, 1, 100, 25.0)
    assert row["skew"] == 4.0 and row["shuffle_read_bytes"] == 25


def test_sql_execution_comment_and_plan(spark):
    desc = '/* {"app": "dbt", "node_id": "model.x.stg_a"} */\nselect 1'
    plan = "== Physical Plan ==\nAdaptiveSparkPlan\n+- BroadcastHashJoin a\n   :- Scan parquet t\n   +- " \
           "BroadcastExchange x\n== Other ==\nignored"
    ev = [{"Event": src.SQL_START, "executionId": 7, "description": desc, "time": 1000,
           "physicalPlanDescription": plan}]
    ex = ops.sql_executions(src.events(lines(spark, ev)), "stg_").collect()[0]
    assert (ex["node_id"], ex["finished"], ex["end_time"]) == ("model.x.stg_a", False, None)
    got = {(r["operator"], r["category"], r["nodes"]) for r in
           ops.plan_operators(src.events(lines(spark, ev))).collect()}
    assert got == {("AdaptiveSparkPlan", "other", 1), ("BroadcastHashJoin", "join", 1), ("Scan", "scan", 1),
                   ("BroadcastExchange", "exchange", 1)}


JOB = """
import sys
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.rolling.enabled", "true")
         .config("spark.eventLog.dir", sys.argv[1]).getOrCreate())
df = spark.range(20000).withColumn("k", F.col("id") % 7)
df.groupBy("k").count().join(spark.range(7).withColumnRenamed("id", "k"), "k").collect()
spark.stop()
"""


def test_real_event_log_parses(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    subprocess.run([sys.executable, "-c", JOB, "file://" + folder], check=True, timeout=600,
                   capture_output=True)
    logs = src.read_eventlog_text(spark, os.path.join(folder, "eventlog_v2_*", "events_*"))
    events = src.events(logs)
    app = ops.applications(events).collect()
    assert len(app) == 1 and app[0]["finished"] and app[0]["tasks"] > 0 and app[0]["spark_version"]
    stages = ops.stage_skew(events).collect()
    assert stages and all(r["duration_s"] is not None for r in stages)
    assert sum(r["tasks"] for r in ops.executors(events).collect()) == app[0]["tasks"]
    assert ops.plan_operators(events).count() > 0


def test_kind_filter_keeps_escaped_event_names(spark):
    # the second job start spells one letter of its event name as a JSON escape (made up for the test)
    ev = [{"Event": "SparkListenerApplicationStart", "App Name": "n", "User": "u", "Timestamp": 1000},
          {"Event": "SparkListenerJobStart", "Job ID": 1},
          '{"Event": "SparkListener\\u004aobStart", "Job ID": 2}',
          '{"Event": "SparkListenerJobStart", "Job ID": 3',
          task(0, 1, 10)]
    parsed = src.parse_events(lines(spark, ev))
    assert sorted(r["e"]["Job ID"] for r in src.of_kind(parsed, src.JOB_START).collect()) == [1, 2]
    app = ops.applications(parsed).collect()[0]
    assert (app["jobs"], app["tasks"]) == (2, 1)


def test_only_one_object_with_a_string_event_is_an_event(spark):
    from runlens.sources import eventlog as src

    values = ['{"Event":"A"}', '{"Event": "B", "Event": "B"}\n', '{"Event":"A"} junk', '{"Event":5}', "5", "", None, '{"x":1}']
    df = spark.createDataFrame([("eventlog_v2_a/events_1_a", i, v) for i, v in enumerate(values)],
                               "file_path string, line_number bigint, value string")
    assert [r["line_number"] for r in src.events(df).orderBy("line_number").collect()] == [0, 1]
