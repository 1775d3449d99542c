"""Interval joins and findings against brute-force versions on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from runlens.operators import dbt as dbt_ops
    from runlens.plans.common import load

    lines = load(spark, sf0001, "log_lines")
    a = dbt_ops.fold_nodes(dbt_ops.dbt_events(lines))
    b = dbt_ops.fold_nodes(dbt_ops.dbt_events(lines.repartition(13, F.rand(3))))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_search_for_words_loses_no_signal(spark):
    from runlens.functions.text import SIGNAL_RULES, signal_of

    # log lines made up for the test; some letters equal ASCII ones only when case is ignored
    texts = ["java.lang.OutOfMemoryError: heap", "xOOMx", "CONTAINER KILLED by YARN for exceeding memory", "Spilling data", "spill 3 to disk",
             "spilled 3 to disk", "GC Overhead limit", "full gc", "Heartbeater x timed out", "heartbeat y time out", "lost executor 3",
             "ExecutorLostFailure (", "Removing Executor 4", "Lost task 1.0", "Resubmitted", "resubmitting", "FetchFailed(", "SlowDown",
             "Throttled", "503 slow down", "Rate Exceeded", "loſt taſK 2", "ſpİllİng", "all is well", "", "memory", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", signal_of(F.col("t")).alias("a"),
                                                                         signal_of(F.col("t"), SIGNAL_RULES).alias("b"))
    rows = df.collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert all(r.a for r in rows[:23]) and not any(r.a for r in rows[23:])
