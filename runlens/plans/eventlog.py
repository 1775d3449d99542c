"""Spark event-log analyses over a folder holding ``eventlog_lines.parquet``.

These replace looking things up by hand in a History Server: the same facts are
computed as tables for every application at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import eventlog as ops
from runlens.plans.common import load, output_dir, write_table, written
from runlens.sources import eventlog as src


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines; each analysis keeps the events it reads, so a branch parses only its kinds."""
    return src.parse_events(load(spark, folder, "eventlog_lines"))


def eventlog_applications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per application across its rolling files, unfinished ones included."""
    return ops.applications(_events(spark, folder))


DEFAULT_TAG = "stg_"


def eventlog_sql_executions(spark: SparkSession, folder: str, tag: str | None = DEFAULT_TAG) -> DataFrame:
    """SQL executions with start, end, duration and error whose description or model contains ``tag``.

    The default looks up staging models (``stg_``); pass ``tag=None`` for every execution.
    """
    return ops.sql_executions(_events(spark, folder), tag)


def eventlog_plan_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Operator counts of each execution's last logged physical plan."""
    return ops.plan_operators(_events(spark, folder))


def eventlog_stage_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage attempt: duration, task skew, shuffle, spill and failures."""
    return ops.stage_skew(_events(spark, folder))


def eventlog_executors(spark: SparkSession, folder: str) -> DataFrame:
    """Per executor: tasks, run and GC time, shuffle, and shares of its application."""
    return ops.executors(_events(spark, folder))


def model_sql_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per dbt model named in query comments: its executions, jobs, tasks and cost."""
    return ops.model_sql_cost(_events(spark, folder))


def sql_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Where each SQL execution lost its time: slowest stage, its share, skew, spill and slowest task."""
    return ops.sql_bottlenecks(_events(spark, folder))


def stage_spill_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per dbt model named in query comments: memory and disk spill of its stages."""
    return ops.model_spill(_events(spark, folder))


def stage_task_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate task run-time percentiles per stage attempt."""
    return ops.stage_task_quantiles(_events(spark, folder))


TYPED_TABLES = {
    "task_end": src.TASK_END,
    "stage_completed": src.STAGE_COMPLETED,
    "job_start": src.JOB_START,
    "job_end": src.JOB_END,
    "sql_start": src.SQL_START,
    "sql_end": src.SQL_END,
    "sql_adaptive": src.SQL_ADAPTIVE,
    "application": None,
    "executor_added": src.EXECUTOR_ADDED,
}


def eventlog_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse event-log lines once and publish typed event tables plus a quarantine of bad lines.

    The parsed lines are written first (partitioned by event kind); each typed table
    and the per-application counts are read back from that single parse.  All
    outputs are overwritten on a rerun.
    """
    out = output_dir(spark, "eventlog_ingest", out_dir)
    parsed = src.parse_events(load(spark, folder, "eventlog_lines"))
    kind = F.when(F.col("is_event"), F.regexp_replace(F.col("e.Event"), r"^.*\.", "")).otherwise(F.lit("_bad"))
    parsed = parsed.withColumns({"kind": kind, "value": F.when(~F.col("is_event"), F.col("value"))})
    back = written(parsed, out, "parsed_events", partition_by=["kind"])
    write_table(back.where("kind = '_bad'").select("file_path", "line_number", "app_id", "value"), out, "quarantine")
    for table, name in TYPED_TABLES.items():
        names = [src.APP_START, src.APP_END] if name is None else [name]
        # the partition column lets each table read the files of its own kinds only
        kinds = [n.rsplit(".", 1)[-1] for n in names]
        rows = back.where(F.col("kind").isin(*kinds) & F.col("e.Event").isin(*names))
        write_table(rows.select("app_id", "file_idx", "line_number", "e.*"), out, table)
    return ops.ingest_counts(back)


# SQL statement (DuckDB dialect) of the application table: first start, end and version
# event in file and line order, counts of jobs, tasks and executors.
EVENTLOG_APPLICATIONS_SQL = r"""
WITH l AS (
  SELECT regexp_extract(file_path, 'eventlog_v2_([^/]+)', 1) AS app_id,
         TRY_CAST(regexp_extract(file_path, 'events_([0-9]+)_[^/]*$', 1) AS BIGINT) AS file_idx,
         line_number, value
  FROM eventlog_lines
), e AS (
  SELECT app_id, file_idx, line_number, value AS j, value->>'$.Event' AS event
  FROM l WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), a AS (
  SELECT app_id,
    arg_min(j->>'$."App Name"', (file_idx, line_number)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
    arg_min(j->>'$.User', (file_idx, line_number)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS user,
    arg_min(TRY_CAST(j->>'$.Timestamp' AS BIGINT), (file_idx, line_number)) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
    arg_min(TRY_CAST(j->>'$.Timestamp' AS BIGINT), (file_idx, line_number)) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
    arg_min(j->>'$."Spark Version"', (file_idx, line_number)) FILTER (WHERE event = 'SparkListenerLogStart') AS spark_version,
    count(DISTINCT TRY_CAST(j->>'$."Job ID"' AS BIGINT)) FILTER (WHERE event = 'SparkListenerJobStart') AS jobs,
    count(*) FILTER (WHERE event = 'SparkListenerJobEnd'
                     AND coalesce(j->>'$."Job Result".Result', '') <> 'JobSucceeded') AS failed_jobs,
    count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS tasks,
    count(*) FILTER (WHERE event = 'SparkListenerTaskEnd'
                     AND coalesce(j->>'$."Task End Reason".Reason', '') <> 'Success') AS failed_tasks,
    count(DISTINCT j->>'$."Executor ID"') FILTER (WHERE event = 'SparkListenerExecutorAdded') AS executors
  FROM e GROUP BY app_id
)
SELECT app_id, app_name, user, spark_version, make_timestamp(start_ms * 1000) AS start_time,
       make_timestamp(end_ms * 1000) AS end_time, end_ms IS NOT NULL AS finished,
       (end_ms - start_ms) / 1000.0 AS duration_s, jobs, failed_jobs, tasks, failed_tasks, executors
FROM a
"""


# Event lines as JSON objects with their application and file/line order; task ends
# with the metrics the analyses read (missing byte counts as 0).
EVENTLOG_EVENTS_SQL = r"""
WITH l AS (
  SELECT regexp_extract(file_path, 'eventlog_v2_([^/]+)', 1) AS app_id,
         TRY_CAST(regexp_extract(file_path, 'events_([0-9]+)_[^/]*$', 1) AS BIGINT) AS file_idx,
         line_number, value
  FROM eventlog_lines
)
SELECT app_id, (file_idx, line_number) AS o, value AS j, value->>'$.Event' AS event
FROM l WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

TASK_ENDS_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + r""")
SELECT app_id,
       TRY_CAST(j->>'$."Stage ID"' AS BIGINT) AS stage_id,
       TRY_CAST(j->>'$."Stage Attempt ID"' AS BIGINT) AS attempt,
       TRY_CAST(j->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
       j->>'$."Task Info"."Executor ID"' AS executor_id,
       coalesce(j->>'$."Task End Reason".Reason' = 'Success', false) AS ok,
       TRY_CAST(j->>'$."Task Metrics"."Executor Run Time"' AS BIGINT) AS run_ms,
       TRY_CAST(j->>'$."Task Metrics"."JVM GC Time"' AS BIGINT) AS gc_ms,
       coalesce(TRY_CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"' AS BIGINT), 0)
       + coalesce(TRY_CAST(j->>'$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"' AS BIGINT), 0)
         AS shuffle_read,
       coalesce(TRY_CAST(j->>'$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"' AS BIGINT), 0)
         AS shuffle_write,
       coalesce(TRY_CAST(j->>'$."Task Metrics"."Memory Bytes Spilled"' AS BIGINT), 0) AS mem_spill,
       coalesce(TRY_CAST(j->>'$."Task Metrics"."Disk Bytes Spilled"' AS BIGINT), 0) AS disk_spill
FROM e WHERE event = 'SparkListenerTaskEnd'
"""

EVENTLOG_STAGE_SKEW_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + "), t AS (" + TASK_ENDS_SQL + r"""),
ta AS (
  SELECT app_id, stage_id, attempt, count(*) AS tasks, count(*) FILTER (WHERE NOT ok) AS failed_tasks,
         max(run_ms) FILTER (WHERE ok) AS max_task_ms, median(run_ms) FILTER (WHERE ok) AS median_task_ms,
         sum(shuffle_read) AS shuffle_read_bytes, sum(shuffle_write) AS shuffle_write_bytes,
         sum(mem_spill) AS memory_spilled, sum(disk_spill) AS disk_spilled
  FROM t GROUP BY ALL
), sc AS (
  SELECT app_id, TRY_CAST(j->>'$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id,
         TRY_CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS BIGINT) AS attempt,
         arg_max({'name': j->>'$."Stage Info"."Stage Name"',
                  'n': TRY_CAST(j->>'$."Stage Info"."Number of Tasks"' AS BIGINT),
                  'd': (TRY_CAST(j->>'$."Stage Info"."Completion Time"' AS BIGINT)
                        - TRY_CAST(j->>'$."Stage Info"."Submission Time"' AS BIGINT)) / 1000.0}, o) AS st
  FROM e WHERE event = 'SparkListenerStageCompleted' GROUP BY ALL
)
SELECT app_id, stage_id, attempt, st.name AS name, st.n AS num_tasks, st.d AS duration_s,
       coalesce(tasks, 0) AS tasks, coalesce(failed_tasks, 0) AS failed_tasks, max_task_ms, median_task_ms,
       CASE WHEN median_task_ms > 0 THEN max_task_ms / median_task_ms END AS skew,
       coalesce(shuffle_read_bytes, 0) AS shuffle_read_bytes, coalesce(shuffle_write_bytes, 0) AS shuffle_write_bytes,
       coalesce(memory_spilled, 0) AS memory_spilled, coalesce(disk_spilled, 0) AS disk_spilled
FROM ta FULL JOIN sc USING (app_id, stage_id, attempt)
"""

EVENTLOG_EXECUTORS_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + "), t AS (" + TASK_ENDS_SQL + r"""),
ad AS (
  SELECT app_id, j->>'$."Executor ID"' AS executor_id,
         arg_max({'h': j->>'$."Executor Info".Host', 'c': TRY_CAST(j->>'$."Executor Info"."Total Cores"' AS BIGINT)}, o)
           AS info
  FROM e WHERE event = 'SparkListenerExecutorAdded' GROUP BY ALL
), tk AS (
  SELECT app_id, executor_id, count(*) AS tasks, count(*) FILTER (WHERE NOT ok) AS failed_tasks,
         coalesce(sum(run_ms), 0) AS run_ms, coalesce(sum(gc_ms), 0) AS gc_ms,
         sum(shuffle_read) AS shuffle_read_bytes, sum(shuffle_write) AS shuffle_write_bytes
  FROM t GROUP BY ALL
), x AS (
  SELECT app_id, executor_id, info.h AS host, info.c AS cores, coalesce(tasks, 0) AS tasks,
         coalesce(failed_tasks, 0) AS failed_tasks, coalesce(run_ms, 0) AS run_ms, coalesce(gc_ms, 0) AS gc_ms,
         coalesce(shuffle_read_bytes, 0) AS shuffle_read_bytes, coalesce(shuffle_write_bytes, 0) AS shuffle_write_bytes
  FROM ad FULL JOIN tk USING (app_id, executor_id) WHERE executor_id IS NOT NULL
)
SELECT app_id, executor_id, host, cores, tasks, failed_tasks, run_ms, gc_ms,
       CASE WHEN run_ms <> 0 THEN gc_ms / run_ms END AS gc_share, shuffle_read_bytes, shuffle_write_bytes,
       CASE WHEN sum(tasks) OVER w <> 0 THEN tasks / sum(tasks) OVER w END AS task_share,
       CASE WHEN sum(run_ms) OVER w <> 0 THEN run_ms / sum(run_ms) OVER w END AS run_share
FROM x WINDOW w AS (PARTITION BY app_id)
"""

# executions of every application; the query's default tag keeps those mentioning 'stg_'
SQL_EXECUTIONS_ALL_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + r"""),
st AS (
  SELECT app_id, TRY_CAST(j->>'$.executionId' AS BIGINT) AS execution_id,
         arg_min({'d': j->>'$.description', 't': TRY_CAST(j->>'$.time' AS BIGINT)}, o) AS s
  FROM e WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart' GROUP BY ALL
), en AS (
  SELECT app_id, TRY_CAST(j->>'$.executionId' AS BIGINT) AS execution_id,
         arg_min({'t': TRY_CAST(j->>'$.time' AS BIGINT), 'err': j->>'$.errorMessage'}, o) AS x
  FROM e WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd' GROUP BY ALL
), c AS (
  SELECT *, nullif(regexp_extract(s.d, '^[\t\n\x0b\f\r ]*/\*((?s).*?)\*/', 1), '') AS comment
  FROM st LEFT JOIN en USING (app_id, execution_id)
)
SELECT app_id, execution_id,
       CASE WHEN json_valid(comment) THEN comment->>'$.node_id' END AS node_id,
       s.d AS description, make_timestamp(s.t * 1000) AS start_time, make_timestamp(x.t * 1000) AS end_time,
       (x.t - s.t) / 1000.0 AS duration_s, x IS NOT NULL AS finished, x.err AS error_message
FROM c
"""

EVENTLOG_SQL_EXECUTIONS_SQL = "WITH x AS (" + SQL_EXECUTIONS_ALL_SQL + """)
SELECT * FROM x WHERE coalesce(contains(description, 'stg_'), false) OR coalesce(contains(node_id, 'stg_'), false)
"""

MODEL_SQL_COST_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + "), t AS (" + TASK_ENDS_SQL + "), x AS (" \
    + SQL_EXECUTIONS_ALL_SQL + r"""),
m AS (SELECT app_id, execution_id, node_id FROM x WHERE node_id IS NOT NULL),
jb AS (
  SELECT m.app_id, m.node_id, TRY_CAST(j->>'$."Job ID"' AS BIGINT) AS job_id,
         CAST(j->'$."Stage IDs"' AS BIGINT[]) AS stage_ids
  FROM e JOIN m ON e.app_id = m.app_id
   AND j->>'$.Properties."spark.sql.execution.id"' = CAST(m.execution_id AS VARCHAR)
  WHERE event = 'SparkListenerJobStart'
), ms AS (
  SELECT DISTINCT app_id, node_id, unnest(stage_ids) AS stage_id FROM jb
), pt AS (
  SELECT app_id, stage_id, attempt, task_id, bool_or(NOT ok) AS failed, sum(run_ms) AS run_ms,
         sum(shuffle_write) AS shuffle_write
  FROM t GROUP BY ALL
), cost AS (
  SELECT ms.app_id, ms.node_id, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
         sum(run_ms) AS run_ms, sum(shuffle_write) AS shuffle_write_bytes
  FROM ms JOIN pt ON pt.app_id = ms.app_id AND pt.stage_id = ms.stage_id GROUP BY ALL
)
SELECT app_id, node_id, executions, coalesce(jobs, 0) AS jobs, coalesce(tasks, 0) AS tasks,
       coalesce(failed_tasks, 0) AS failed_tasks, coalesce(run_ms, 0) AS run_ms,
       coalesce(shuffle_write_bytes, 0) AS shuffle_write_bytes
FROM (SELECT app_id, node_id, count(*) AS executions FROM m GROUP BY ALL) a
LEFT JOIN (SELECT app_id, node_id, count(DISTINCT job_id) AS jobs FROM jb GROUP BY ALL) b USING (app_id, node_id)
LEFT JOIN cost USING (app_id, node_id)
"""

# Per model: the stages its jobs listed, with their spill totals and spilling tasks.
STAGE_SPILL_BY_MODEL_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + "), t AS (" + TASK_ENDS_SQL + "), x AS (" \
    + SQL_EXECUTIONS_ALL_SQL + r"""),
m AS (SELECT app_id, execution_id, node_id FROM x WHERE node_id IS NOT NULL),
ms AS (
  SELECT DISTINCT m.app_id, m.node_id, unnest(CAST(j->'$."Stage IDs"' AS BIGINT[])) AS stage_id
  FROM e JOIN m ON e.app_id = m.app_id
   AND j->>'$.Properties."spark.sql.execution.id"' = CAST(m.execution_id AS VARCHAR)
  WHERE event = 'SparkListenerJobStart'
), st AS (
  SELECT app_id, stage_id, sum(mem_spill) AS memory_spilled, sum(disk_spill) AS disk_spilled,
         count(*) FILTER (WHERE disk_spill > 0) AS spilling_tasks
  FROM t GROUP BY ALL
)
SELECT ms.app_id, ms.node_id, count(*) AS stages, sum(memory_spilled) AS memory_spilled,
       sum(disk_spilled) AS disk_spilled, sum(spilling_tasks) AS spilling_tasks
FROM ms JOIN st ON st.app_id = ms.app_id AND st.stage_id = ms.stage_id GROUP BY ALL
"""

# Operators of each execution's last logged plan: the lines after the physical-plan header up
# to the next '==' line, tree marks removed, first word counted.
EVENTLOG_PLAN_OPERATORS_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + r"""),
l AS (
  SELECT app_id, TRY_CAST(j->>'$.executionId' AS BIGINT) AS execution_id,
         arg_max({'p': j->>'$.physicalPlanDescription'}, o).p AS plan
  FROM e
  WHERE event IN ('org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart',
                  'org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate')
  GROUP BY ALL
), h AS (
  SELECT app_id, execution_id, string_split(plan, chr(10)) AS lines FROM l WHERE plan IS NOT NULL
), a AS (
  SELECT app_id, execution_id,
         lines[list_position(list_transform(lines, lambda x: starts_with(x, '== Physical Plan ==')), true) + 1:]
           AS after
  FROM h WHERE list_position(list_transform(lines, lambda x: starts_with(x, '== Physical Plan ==')), true) > 0
), b AS (
  SELECT app_id, execution_id,
         coalesce(after[1:list_position(list_transform(after, lambda x: starts_with(x, '==')), true) - 1], []) AS body,
         list_position(list_transform(after, lambda x: starts_with(x, '==')), true) AS stop, after
  FROM a
), x AS (
  SELECT app_id, execution_id, unnest(CASE WHEN stop > 0 THEN body ELSE after END) AS line FROM b
), y AS (
  SELECT app_id, execution_id,
         regexp_extract(regexp_replace(line, '^(?: |\+-|:-|:|\|)*', ''), '^(\S+)', 1) AS operator
  FROM x WHERE trim(line) <> ''
)
SELECT app_id, execution_id, operator,
       CASE WHEN starts_with(operator, 'Scan') OR starts_with(operator, 'FileScan') THEN 'scan'
            WHEN contains(operator, 'Join') THEN 'join'
            WHEN contains(operator, 'Exchange') THEN 'exchange' ELSE 'other' END AS category,
       count(*) AS nodes
FROM y WHERE operator <> '' GROUP BY ALL
"""

# Per execution: its longest completed stage attempt, that attempt's longest task, and its plan's operators.
SQL_BOTTLENECKS_SQL = "WITH e AS (" + EVENTLOG_EVENTS_SQL + "), t AS (" + TASK_ENDS_SQL + "), x AS (" + SQL_EXECUTIONS_ALL_SQL \
    + "), k AS (" + EVENTLOG_STAGE_SKEW_SQL + "), o AS (" + EVENTLOG_PLAN_OPERATORS_SQL + r"""),
es AS (
  SELECT DISTINCT x.app_id, execution_id, unnest(CAST(j->'$."Stage IDs"' AS BIGINT[])) AS stage_id
  FROM e JOIN x ON e.app_id = x.app_id AND j->>'$.Properties."spark.sql.execution.id"' = CAST(execution_id AS VARCHAR)
  WHERE event = 'SparkListenerJobStart'
), sc AS (
  SELECT app_id, CAST(j->>'$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id, j->>'$."Stage Info"."Stage Name"' AS stage_name,
         CAST(j->>'$."Stage Info"."Stage Attempt ID"' AS BIGINT) AS attempt,
         CAST(j->>'$."Stage Info"."Completion Time"' AS BIGINT) - CAST(j->>'$."Stage Info"."Submission Time"' AS BIGINT) AS ms
  FROM e WHERE event = 'SparkListenerStageCompleted'
), r AS (
  SELECT app_id, execution_id, stage_id, attempt, stage_name, ms, count(*) OVER w AS stage_attempts, sum(ms) OVER w AS all_ms,
         row_number() OVER (PARTITION BY app_id, execution_id ORDER BY ms DESC, stage_id, attempt) AS place
  FROM es JOIN sc USING (app_id, stage_id) WHERE ms IS NOT NULL WINDOW w AS (PARTITION BY app_id, execution_id)
), tr AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, stage_id, attempt ORDER BY run_ms DESC NULLS LAST, task_id) AS place FROM t WHERE ok
), n AS (
  SELECT app_id, execution_id, sum(nodes) FILTER (WHERE category = 'join') AS joins,
         sum(nodes) FILTER (WHERE category = 'exchange') AS exchanges
  FROM o GROUP BY ALL
)
SELECT x.app_id, x.execution_id, x.node_id, x.duration_s, coalesce(stage_attempts, 0) AS stage_attempts, r.stage_id, r.attempt,
       r.stage_name, ms / 1000.0 AS stage_s, CASE WHEN all_ms <> 0 THEN ms / all_ms END AS stage_share, k.skew, k.disk_spilled,
       tr.task_id AS slow_task_id, tr.executor_id AS slow_task_executor, coalesce(joins, 0) AS joins, coalesce(exchanges, 0) AS exchanges
FROM x LEFT JOIN r ON r.app_id = x.app_id AND r.execution_id = x.execution_id AND r.place = 1
LEFT JOIN k ON k.app_id = r.app_id AND k.stage_id = r.stage_id AND k.attempt = r.attempt
LEFT JOIN tr ON tr.app_id = r.app_id AND tr.stage_id = r.stage_id AND tr.attempt = r.attempt AND tr.place = 1
LEFT JOIN n ON n.app_id = x.app_id AND n.execution_id = x.execution_id
"""
