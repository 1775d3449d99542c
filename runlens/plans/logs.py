"""Driver and executor log analyses over a folder of exported log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import session_uuid_of_stream
from runlens.operators import logs as ops
from runlens.plans.common import load, output_dir, stage, write_table, written
from runlens.sources import logs as src


def zero(c: str):
    """A count column where a missing count is 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "log_lines")


def _session_lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.session_lines(_lines(spark, folder))


def _extracted(spark: SparkSession, folder: str, extract) -> DataFrame:
    """What ``extract`` takes from session lines; copies of a line are removed from its short rows."""
    return src.distinct_lines(extract(src.session_lines(_lines(spark, folder), distinct=False)))


def log_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every stream, oldest first, with its position in the stream."""
    return src.log_stream_scan(_lines(spark, folder))


def log_group_list(spark: SparkSession, folder: str, prefix: str = src.SESSION_GROUP_PREFIX) -> DataFrame:
    """Log groups whose name starts with ``prefix``."""
    return src.log_group_list(_lines(spark, folder), prefix)


def session_stream_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """For each session UUID known to the metrics, the log streams whose name contains it."""
    return src.session_stream_discovery(_lines(spark, folder), load(spark, folder, "metric_samples"))


def session_log_scan(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """All lines of each session within [start, end), merged by time and cleaned."""
    return src.session_log_scan(_lines(spark, folder), start, end)


def log_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Session lines with a severity column."""
    return _extracted(spark, folder, ops.log_levels)


def log_error_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """WARN and ERROR lines of each session grouped by their digit-masked text."""
    return ops.error_signatures(_extracted(spark, folder, ops.signature_lines))


def log_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Finished and failed Spark jobs with their duration in seconds."""
    return _extracted(spark, folder, ops.job_lines)


def log_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Finished and failed Spark stages with kind, callsite and duration."""
    return _extracted(spark, folder, ops.stage_lines)


def log_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Session lines showing one of six kinds of trouble."""
    return _extracted(spark, folder, ops.signal_lines)


def log_signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trouble lines per kind per session."""
    return ops.signal_counts(_extracted(spark, folder, ops.signal_lines))


def log_slowest_stages(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    """The n longest logged stages of each session."""
    return ops.slowest_stages(_extracted(spark, folder, ops.stage_lines), n)


def error_signature_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct WARN/ERROR signatures per log group and day, over all groups."""
    every_group = src.session_lines(_lines(spark, folder), prefix="", distinct=False)
    return ops.signature_distinct_approx(src.distinct_lines(ops.signature_lines(every_group)))


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per log group, stream and day: how many distinct lines arrived more than an hour late."""
    return ops.late_lines(src.distinct_lines(_lines(spark, folder)))


def spark_log_ingest(spark: SparkSession, folder: str, out_dir: str | None = None,
                     late_after_ms: int = 3_600_000) -> DataFrame:
    """Publish the clean session line table, partitioned by session.

    One row per distinct line with its session, level and a ``late`` flag (ingested
    more than an hour after the event).  The table is overwritten on a rerun, so a
    restart after a failure gives the same table.  Returns the written table.
    """
    out = output_dir(spark, "spark_log_ingest", out_dir)
    rows = _session_lines(spark, folder).select(
        "event_id", "session_uuid", "log_group", "log_stream", "seq", "ts", "level",
        ((F.col("ingestion_time_ms") - F.col("event_time_ms")) > late_after_ms).alias("late"),
        "message",
    )
    return written(rows, out, "session_lines", partition_by=["session_uuid"]).select("event_id", "session_uuid", "log_group", "log_stream", "seq", "ts", "level", "late", "message")


def session_log_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole log analysis per session: writes job, stage, signature and signal tables.

    The session line table is written once and read back, so the raw export is scanned and
    de-duplicated a single time.  One pass through its text picks the lines that some report
    may need, and the reports read only these.
    """
    out = output_dir(spark, "session_log_report", out_dir)
    lines = written(_session_lines(spark, folder), out, "session_lines", partition_by=["session_uuid"])
    told = stage(spark, ops.telling_lines(lines).drop("event_time_ms", "ingestion_time_ms"), "telling-lines")
    jobs = spark.read.parquet(write_table(ops.job_lines(told), out, "jobs"))
    stages = spark.read.parquet(write_table(ops.stage_lines(told), out, "stages"))
    sigs = spark.read.parquet(write_table(ops.error_signatures(ops.signature_lines(told)), out, "error_signatures"))
    signals = spark.read.parquet(write_table(ops.signal_lines(told), out, "signals"))
    base = lines.groupBy("session_uuid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level") == "ERROR").alias("error_lines"),
        F.count_if(F.col("level") == "WARN").alias("warn_lines"),
    )
    j = jobs.groupBy("session_uuid").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("outcome") == "failed").alias("failed_jobs"))
    s = stages.groupBy("session_uuid").agg(
        F.count(F.lit(1)).alias("stages"), F.count_if(F.col("outcome") == "failed").alias("failed_stages"),
        F.max("duration_s").alias("longest_stage_s"))
    g = sigs.groupBy("session_uuid").agg(F.count(F.lit(1)).alias("signatures"))
    t = signals.groupBy("session_uuid").agg(F.count(F.lit(1)).alias("signals"))
    out_df = base
    for part in (j, s, g, t):
        out_df = out_df.join(part, "session_uuid", "left")
    return out_df.select(
        "session_uuid", zero("lines"), zero("error_lines"), zero("warn_lines"), zero("jobs"), zero("failed_jobs"),
        zero("stages"), zero("failed_stages"), zero("signatures"), zero("signals"), "longest_stage_s",
    )


# SQL statement (DuckDB dialect) over the input tables, stating what some of the
# queries above return; the test suite compares each query with its statement.
SESSION_LINES_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (event_id) * FROM log_lines WHERE starts_with(log_group, '/etl/sessions/')
)
SELECT event_id,
       regexp_replace(log_stream, '-(driver|exec-[0-9]+)$', '') AS session_uuid,
       log_group, log_stream, seq, make_timestamp(event_time_ms * 1000) AS ts,
       regexp_replace(coalesce(message, ''), '\n+$', '') AS message
FROM d
"""

LOG_GROUP_LIST_SQL = """
SELECT DISTINCT log_group FROM log_lines WHERE starts_with(log_group, '/etl/sessions/')
"""

LOG_LEVELS_SQL = r"""
WITH s AS (""" + SESSION_LINES_SQL + r""")
SELECT event_id, log_stream, nullif(regexp_extract(message, '\b(ERROR|WARN|INFO)\b', 1), '') AS level FROM s
"""

LOG_JOBS_SQL = r"""
WITH s AS (""" + SESSION_LINES_SQL + r"""),
m AS (
  SELECT *, regexp_extract(message, 'Job (\d+) (finished|failed): (.*?),? took ([\d.]+) (s|ms)',
                           ['job', 'outcome', 'action', 'num', 'unit']) AS g
  FROM s WHERE regexp_matches(message, 'Job (\d+) (finished|failed): (.*?),? took ([\d.]+) (s|ms)')
)
SELECT event_id, session_uuid, ts, TRY_CAST(g.job AS BIGINT) AS job, g.outcome AS outcome,
       left(g.action, 120) AS action,
       CASE WHEN regexp_full_match(g.num, '[0-9]+\.?[0-9]*|\.[0-9]+')
            THEN TRY_CAST(g.num AS DOUBLE) / CASE WHEN g.unit = 'ms' THEN 1000.0 ELSE 1.0 END END AS duration_s
FROM m
"""

LOG_SIGNALS_SQL = r"""
WITH s AS (""" + SESSION_LINES_SQL + r"""),
k AS (
  SELECT event_id, session_uuid, ts,
    CASE WHEN regexp_matches(message, '(?i)OutOfMemoryError|OOM|Container killed .* memory') THEN 'out_of_memory'
         WHEN regexp_matches(message, '(?i)[Ss]pilling|spill(ed)? .* to disk') THEN 'disk_spill'
         WHEN regexp_matches(message, '(?i)GC overhead|Full GC|heartbeat(er)? .* timed? ?out') THEN 'gc_pressure'
         WHEN regexp_matches(message, '(?i)Lost executor|ExecutorLostFailure|Removing executor') THEN 'lost_executor'
         WHEN regexp_matches(message, '(?i)Lost task|Resubmitt(ed|ing)|FetchFailed') THEN 'task_retry'
         WHEN regexp_matches(message, '(?i)SlowDown|Throttl|503 Slow Down|Rate exceeded') THEN 'throttling'
    END AS signal,
    left(message, 500) AS message
  FROM s
)
SELECT * FROM k WHERE signal IS NOT NULL
"""

LOG_SIGNAL_COUNTS_SQL = "WITH k AS (" + LOG_SIGNALS_SQL + """)
SELECT session_uuid, signal, count(*) AS count FROM k GROUP BY ALL
"""


SESSION_STREAM_DISCOVERY_SQL = """
WITH s AS (
  SELECT DISTINCT d.Value AS session_uuid FROM metric_samples, unnest(dimensions) AS t(d) WHERE d.Name = 'JobName'
), st AS (
  SELECT DISTINCT log_group, log_stream FROM log_lines WHERE starts_with(log_group, '/etl/sessions/')
)
SELECT session_uuid, log_group, log_stream FROM s JOIN st ON contains(st.log_stream, s.session_uuid)
"""

LOG_STREAM_SCAN_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM log_lines)
SELECT log_group, log_stream,
       row_number() OVER (PARTITION BY log_group, log_stream ORDER BY event_time_ms, seq, event_id) AS pos,
       event_id, make_timestamp(event_time_ms * 1000) AS ts, seq, message
FROM d
"""

LOG_STAGES_SQL = r"""
WITH s AS (""" + SESSION_LINES_SQL + r"""),
m AS (
  SELECT *, regexp_extract(message,
                           '(ShuffleMapStage|ResultStage|Stage) (\d+) \((.*?)\) (finished|failed) in ([\d.]+) (s|ms)',
                           ['kind', 'stage', 'callsite', 'outcome', 'num', 'unit']) AS g
  FROM s
  WHERE regexp_matches(message, '(ShuffleMapStage|ResultStage|Stage) (\d+) \((.*?)\) (finished|failed) in ([\d.]+) (s|ms)')
)
SELECT event_id, session_uuid, ts, TRY_CAST(g.stage AS BIGINT) AS stage, g.kind AS kind,
       left(g.callsite, 120) AS callsite, g.outcome AS outcome,
       CASE WHEN regexp_full_match(g.num, '[0-9]+\.?[0-9]*|\.[0-9]+')
            THEN TRY_CAST(g.num AS DOUBLE) / CASE WHEN g.unit = 'ms' THEN 1000.0 ELSE 1.0 END END AS duration_s
FROM m
"""

LOG_ERROR_SIGNATURES_SQL = r"""
WITH s AS (""" + SESSION_LINES_SQL + r"""),
l AS (
  SELECT *, nullif(regexp_extract(message, '\b(ERROR|WARN|INFO)\b', 1), '') AS level FROM s
)
SELECT session_uuid, left(regexp_replace(message, '\p{Nd}+', '#', 'g'), 300) AS signature,
       arg_min(level, (ts, log_stream, seq)) AS level, count(*) AS count, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(left(message, 500), (ts, log_stream, seq)) AS example
FROM l WHERE level IN ('ERROR', 'WARN') GROUP BY ALL
"""

SESSION_LOG_SCAN_SQL = "WITH s AS (" + SESSION_LINES_SQL + """)
SELECT session_uuid, row_number() OVER (PARTITION BY session_uuid ORDER BY ts, log_stream, seq, event_id) AS pos,
       event_id, ts, log_group, log_stream, message
FROM s
"""

# The default fifteen longest stages of each session.
LOG_SLOWEST_STAGES_SQL = "WITH st AS (" + LOG_STAGES_SQL + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY session_uuid ORDER BY duration_s DESC, ts, event_id) AS rank
  FROM st WHERE duration_s IS NOT NULL
)
SELECT session_uuid, rank, event_id, kind || ' ' || stage || ' (' || callsite || ')' AS label, duration_s
FROM r WHERE rank <= 15
"""

# Lines per group, stream and UTC day, those ingested over an hour late, worst lateness.
LATE_LINE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM log_lines)
SELECT log_group, log_stream, CAST(make_timestamp(event_time_ms * 1000) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE ingestion_time_ms - event_time_ms > 3600000) AS late_lines,
       max(ingestion_time_ms - event_time_ms) / 3600000.0 AS max_lateness_h
FROM d GROUP BY ALL
"""


def analyze_session_logs(spark: SparkSession, folder: str, session_uuid: str | None = None, start=None, end=None,
                         top_n: int = 15) -> dict[str, DataFrame]:
    """The whole log analysis of one session (or of every session when none is named).

    Returns lazy DataFrames under ``errors``, ``jobs``, ``stages``, ``signals``,
    ``signal_counts``, ``slowest_stages`` and ``events`` for lines in [start, end).
    """
    raw = _lines(spark, folder)
    if session_uuid is not None:
        # copies of a line share its stream, so the session is chosen before the de-duplication shuffle
        raw = raw.where(session_uuid_of_stream(F.col("log_stream")) == session_uuid)
    lines = src.session_lines(raw, start=start, end=end)
    stages = ops.stage_lines(lines)
    return {
        "errors": ops.error_signatures(ops.signature_lines(lines)),
        "jobs": ops.job_lines(lines),
        "stages": stages,
        "signals": ops.signal_lines(lines),
        "signal_counts": ops.signal_counts(ops.signal_lines(lines)),
        "slowest_stages": ops.slowest_stages(stages, top_n),
        "events": lines,
    }
