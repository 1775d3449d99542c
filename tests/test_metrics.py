"""Metric roll-ups, the own/roll-up fallback and report formats on samples made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.functions import formats as fmt
from runlens.operators import metrics as ops
from runlens.sources.tables import METRIC_SAMPLES

EXEC = "glue.driver.ExecutorAllocationManager.executors"
START = dt.datetime(2026, 2, 1, 4, 0, 0)


def sample(metric, run, value, minute=0, second=0, ns="Glue", job="j1", type_=None):
    dims = [{"Name": "JobName", "Value": job}, {"Name": "JobRunId", "Value": run}]
    if type_:
        dims.append({"Name": "Type", "Value": type_})
    return (START + dt.timedelta(minutes=minute, seconds=second), ns, metric, dims, value)


def frames(spark, rows):
    samples = spark.createDataFrame(rows, METRIC_SAMPLES)
    roll = ops.rollup(samples, 60)
    jobs = ops.session_jobs(samples)
    return samples, ops.scope(roll, jobs), jobs.select("session").distinct()


# a session of three minutes that asked for more executors than it got; its job alone reports failed tasks
SHORT_OF_EXECUTORS = [
    *[sample(f"{EXEC}.numberAllExecutors", "nightly", n, minute) for minute, n in enumerate([2.0, 6.0, 4.0])],
    sample(f"{EXEC}.numberMaxNeededExecutors", "nightly", 12.0),
    sample("glue.driver.aggregate.bytesRead", "nightly", 1536.0),
    sample("glue.driver.aggregate.numFailedTasks", "nightly", 0.0),
    sample("glue.driver.aggregate.numFailedTasks", "ALL", 7.0),
    sample("glue.driver.aggregate.elapsedTime", "nightly", 90_000.0),
    sample("glue.error.THROTTLING", "nightly", 3.0, ns="Glue Observability"),
]


def values(spark, rows):
    samples, scoped, sessions = frames(spark, rows)
    points = ops.select_points(scoped, ops.SUMMARY_SELECTORS)
    picked = ops.picked_values(ops.fallback_choice(points), ops.SUMMARY_SELECTORS)
    wide = ops.wide_values(sessions, picked, [s.name for s in ops.SUMMARY_SELECTORS])
    ep = ops.select_points(scoped, [ops.EXECUTORS_AVERAGE])
    usage = ops.executor_usage(ep, ops.fallback_choice(ep))
    span = scoped.groupBy("session").agg(F.min("ts").alias("window_start"), F.max("ts").alias("window_end"))
    return (wide.join(usage, "session", "left").join(ops.error_categories(scoped), "session", "left")
            .join(span, "session", "left"))


@pytest.mark.parametrize("own,shared,expected", [
    ([1.0, -1.0], [5.0], True),
    ([0.0], [5.0], False),
    ([0.0], [0.0], True),
    ([], [0.0], False),
])
def test_fallback_branches(spark, own, shared, expected):
    metric = "glue.driver.aggregate.numFailedTasks"
    rows = [sample(metric, "s1", v, minute=i) for i, v in enumerate(own)]
    rows += [sample(metric, "ALL", v, minute=i) for i, v in enumerate(shared)]
    rows.append(sample("glue.driver.other", "s1", 1.0))
    _, scoped, _ = frames(spark, rows)
    points = ops.select_points(scoped, [ops.Selector("x", "numFailedTasks", "Sum")])
    choice = ops.fallback_choice(points).collect()
    assert [r["use_own"] for r in choice] == [expected]


def test_sessions_do_not_borrow_each_other(spark):
    metric = "glue.driver.aggregate.numFailedTasks"
    rows = [sample(metric, "s1", 0.0, job="j1"), sample(metric, "s2", 7.0, job="j2"), sample(metric, "ALL", 3.0, job="j1")]
    _, scoped, sessions = frames(spark, rows)
    sel = [ops.Selector("failed", "numFailedTasks", "Sum", "sum")]
    picked = {r["session"]: r["value"] for r in ops.picked_values(
        ops.fallback_choice(ops.select_points(scoped, sel)), sel).collect()}
    assert picked == {"s1": 3.0, "s2": 7.0}


def test_stats_of_a_maximum_only_series(spark):
    roll = spark.createDataFrame([("Glue", "m", "j", "s", "gauge", START, "Maximum", 4.0)],
                                 "namespace string, metric string, job_name string, job_run_id string, kind string, "
                                 "ts timestamp, stat string, value double")
    r = ops.metric_stats(roll).collect()[0]
    assert (r["datapoints"], r["max"], r["min"], r["avg"], r["last"], r["total"]) == (0, 4.0, None, None, None, None)


def test_error_categories(spark):
    err = "glue.error.OUT_OF_MEMORY"
    cases = {
        "a": [sample(err, "a", 2.0, job="ja"), sample(err, "ALL", 2.0, job="ja")],
        "b": [sample(err, "b", 0.0, job="jb")],
        "c": [sample("glue.driver.other", "c", 1.0, job="jc")],
    }
    _, scoped, _ = frames(spark, [r for rows in cases.values() for r in rows])
    got = {r["session"]: r["errors"] for r in ops.error_categories(scoped).collect()}
    assert got == {"a": "OUT_OF_MEMORY=4", "b": "none"}


def test_nan_samples_are_missing(spark):
    rows = [sample("glue.driver.aggregate.recordsRead", "s", float("nan")),
            sample("glue.driver.aggregate.recordsRead", "s", 5.0, second=5)]
    samples = spark.createDataFrame(rows, METRIC_SAMPLES)
    assert [r["value"] for r in ops.rollup(samples).collect()] == [5.0]


def test_kind_rule(spark):
    rows = [sample("glue.x.error.y", "s", 1.0), sample("glue.driver.jvm.heap.used", "s", 1.0, type_="count"),
            sample("glue.driver.jvm.heap.used", "t", 1.0, type_="bogus")]
    got = {(r["job_run_id"], r["metric"]): r["kind"] for r in ops.series(spark.createDataFrame(rows, METRIC_SAMPLES))
           .collect()}
    assert got == {("s", "glue.x.error.y"): "count", ("s", "glue.driver.jvm.heap.used"): "count",
                   ("t", "glue.driver.jvm.heap.used"): "gauge"}


def test_formats(spark):
    df = spark.createDataFrame([(1023.0, 120.0), (1024.0, 86400.0), (1024.0**5, 1.5)], "b double, s double")
    got = df.select(fmt.human_bytes(F.col("b")).alias("b"), fmt.duration_text(F.col("s")).alias("d")).collect()
    assert [(r["b"], r["d"]) for r in got] == [("1,023.00 B", "0:02:00"), ("1.00 KB", "1 day, 0:00:00"),
                                               ("1.00 PB", "0:00:01.500000")]


def test_a_session_alone_gets_the_same_values(spark, sf0001):
    from runlens.plans.common import load

    samples = load(spark, sf0001, "metric_samples")

    def wide(df):
        roll = ops.rollup(df)
        jobs = ops.session_jobs(df)
        scoped = ops.scope(roll, jobs)
        points = ops.select_points(scoped, ops.SUMMARY_SELECTORS)
        picked = ops.picked_values(ops.fallback_choice(points), ops.SUMMARY_SELECTORS)
        return {(r["session"], r["selector"]): r["value"] for r in picked.collect()}

    everything = wide(samples)
    one = sorted({s for s, _ in everything})[0]
    jobs = [r[0] for r in ops.session_jobs(samples).where(F.col("session") == one).select("job_name").collect()]
    run, job = ops.dimension("JobRunId"), ops.dimension("JobName")
    alone = wide(samples.where((run == one) | ((run == "ALL") & job.isin(jobs))))
    assert alone == {k: v for k, v in everything.items() if k[0] == one}
