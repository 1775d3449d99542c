"""Archive of everything known about each dbt run, kept before the services that hold it expire it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import eventlog as events_ops
from runlens.operators import metrics as mops
from runlens.operators.triage import interval_join, lines_of_sessions
from runlens.plans.common import load, output_dir, stage
from runlens.plans.triage import SESSION_APPS_SQL, SESSION_STREAMS_SQL
from runlens.sources import eventlog as event_src
from runlens.sources import logs as src

#: Archive tables and the column that counts their rows.
TABLES = {"dbt_log": "dbt_lines", "session_log": "session_lines", "metric_samples": "samples", "event_log": "event_lines"}


def _keep(rows: DataFrame, out: str, table: str) -> None:
    """Write the rows of each run in place of those kept for it before; other runs stay as they are."""
    writer = rows.hint("rebalance", "run_stream").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_stream").parquet(f"{out}/{table}")


def run_evidence_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Keep each run's dbt lines, and its session's log lines, metric samples and event-log lines.

    Log lines and samples are those between the run's first and last dbt line; event logs are kept whole, as one
    application may serve several runs.  Each table is partitioned by ``run_stream`` and a run's part is
    replaced as a whole, so a job that stopped can simply be started again, and a later job adds new runs.  Runs
    that share a session each have their own copy.  Returns the number of rows kept for each run.
    """
    out = output_dir(spark, "run_evidence", out_dir)
    lines, samples = load(spark, folder, "log_lines"), load(spark, folder, "metric_samples")
    runs = load(spark, folder, "runs").select("log_group", "log_stream", "session_name")
    dbt_lines = src.distinct_lines(lines.join(runs.drop("session_name"), ["log_group", "log_stream"]))
    _keep(dbt_lines.select(*lines.columns, F.col("log_stream").alias("run_stream")), out, "dbt_log")

    kept = spark.read.schema("event_time_ms bigint, run_stream string").parquet(f"{out}/dbt_log")
    time = [F.timestamp_millis(c).alias(n) for c, n in ((F.min("event_time_ms"), "started_at"), (F.max("event_time_ms"), "finished_at"))]
    named = runs.select(F.col("log_stream").alias("run_stream"), "session_name").where("session_name is not null")
    windows = stage(spark, named.join(kept.groupBy("run_stream").agg(*time), "run_stream"), "run-windows")

    in_sessions = lines_of_sessions(lines.where(F.col("log_group").startswith(src.SESSION_GROUP_PREFIX)), samples)
    found = interval_join(windows, in_sessions.withColumn("ts", src.event_time()), "session_name", "ts")
    _keep(found.dropDuplicates(["run_stream", "event_id"]).select(*lines.columns, "run_stream"), out, "session_log")

    own = samples.withColumn("session_name", mops.dimension("JobRunId"))
    _keep(interval_join(windows, own, "session_name", "ts").select(*samples.columns, "run_stream"), out, "metric_samples")

    event_lines = load(spark, folder, "eventlog_lines")
    apps = events_ops.app_names(event_src.parse_events(event_lines)).withColumnRenamed("app_name", "session_name")
    of_runs = apps.join(named, "session_name").select("app_id", "run_stream")
    by_app = event_lines.withColumn("app_id", event_src.app_id_of(F.col("file_path"))).join(of_runs, "app_id")
    _keep(by_app.select(*event_lines.columns, "run_stream"), out, "event_log")

    result = runs
    for table, count in TABLES.items():
        rows = spark.read.schema("run_stream string").parquet(f"{out}/{table}")
        counts = rows.groupBy(F.col("run_stream").alias("log_stream")).agg(F.count(F.lit(1)).alias(count))
        result = result.join(counts, "log_stream", "left")
    return result.na.fill(0, list(TABLES.values())).select("log_group", "log_stream", "session_name", "dbt_lines", "session_lines", "samples", "event_lines")


RUN_EVIDENCE_SQL = "WITH ss AS (" + SESSION_STREAMS_SQL + "), a AS (" + SESSION_APPS_SQL + r"""),
l AS (SELECT DISTINCT ON (event_id) * FROM log_lines),
w AS (
  SELECT r.log_group, r.log_stream, r.session_name, count(event_id) AS dbt_lines, min(event_time_ms) AS t0, max(event_time_ms) AS t1
  FROM runs r LEFT JOIN l ON l.log_group = r.log_group AND l.log_stream = r.log_stream GROUP BY ALL
)
SELECT log_group, log_stream, session_name, dbt_lines,
  (SELECT count(*) FROM l JOIN ss ON ss.log_stream = l.log_stream
   WHERE ss.session_name = w.session_name AND starts_with(l.log_group, '/etl/sessions/') AND l.event_time_ms BETWEEN t0 AND t1) AS session_lines,
  (SELECT count(*) FROM metric_samples m WHERE list_filter(m.dimensions, lambda d: d.Name = 'JobRunId')[1].Value = w.session_name
   AND epoch_us(m.ts) BETWEEN t0 * 1000 AND t1 * 1000) AS samples,
  (SELECT count(*) FROM eventlog_lines e JOIN a ON regexp_extract(e.file_path, 'eventlog_v2_([^/]+)', 1) = a.app_id
   WHERE a.session_name = w.session_name) AS event_lines
FROM w
"""
