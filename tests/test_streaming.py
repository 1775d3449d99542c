"""Streaming jobs end where the batch queries end, and a restart adds nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from runlens.operators import dbt as dbt_ops
from runlens.plans.common import load
from runlens.plans.warehouse import Warehouse
from runlens.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dbt_status_stream_equals_batch_counts(spark, sf0001):
    batch = dbt_ops.status_counts(dbt_ops.fold_nodes(dbt_ops.dbt_events(load(spark, sf0001, "log_lines"))))
    stream = jobs.dbt_node_status_stream(spark, sf0001)
    assert _rows(stream) == _rows(batch.select("log_stream", "status", "nodes"))


def test_line_ingest_restart_adds_nothing(spark, sf0001):
    wh = Warehouse.scratch(spark, prefix="stream_test")
    checkpoint = os.path.join(tempfile.mkdtemp(prefix="run-"), "cp")
    jobs.start_line_ingest(spark, sf0001, wh, checkpoint).awaitTermination()
    first = wh.table("clean_lines").count()
    jobs.start_line_ingest(spark, sf0001, wh, checkpoint).awaitTermination()
    again = wh.table("clean_lines")
    distinct = load(spark, sf0001, "log_lines").select("event_id").distinct().count()
    assert first == again.count() == distinct
    assert again.select("event_id").distinct().count() == distinct


def test_late_and_repeated_lines_across_batches(spark):
    from runlens.sources.tables import LOG_LINES

    folder = tempfile.mkdtemp(prefix="run-")
    table = os.path.join(folder, "log_lines.parquet")
    day = 86_400_000
    # made-up lines: the second file holds lines two days older than the first, and repeats
    first = [(str(i), 10 * day + i, 10 * day + i, "g", "s", i, f"m{i}") for i in range(5)]
    second = [(str(i + 100), 8 * day + i, 10 * day, "g", "s", i, None) for i in range(5)] + first[:2]
    spark.createDataFrame(first, LOG_LINES).coalesce(1).write.mode("append").parquet(table)
    spark.createDataFrame(second, LOG_LINES).coalesce(1).write.mode("append").parquet(table)
    wh = Warehouse.scratch(spark, prefix="stream_test")
    cp = os.path.join(folder, "cp")
    jobs.start_line_ingest(spark, folder, wh, cp, files_per_batch=1).awaitTermination()
    got = wh.table("clean_lines")
    assert got.count() == 10 and got.select("event_id").distinct().count() == 10
    assert got.where(F.col("message").isNull()).count() == 5


def test_minute_partials_survive_a_replay(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-")
    partials = os.path.join(folder, "partials")
    batch = jobs.minute_samples(load(spark, sf0001, "metric_samples"))
    jobs.write_minute_partials(batch, 0, partials)
    jobs.write_minute_partials(batch, 0, partials)
    once = jobs.minutes_from_partials(spark, partials)
    assert once.agg(F.sum("samples")).first()[0] == batch.count()
