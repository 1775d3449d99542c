"""Scans over exported log lines: distinct lines, stream scans, session discovery.

Exported logs repeat lines (the same ``event_id`` twice) and arrive late, so every
job keeps one row per ``event_id``.  Copies of a line are identical, so jobs first filter
lines and extract what they need, and remove copies from that short result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import clean_log_message, log_level, session_uuid_of_stream
from runlens.operators.ranking import position_within

DBT_GROUP = "/orchestration/dbt/runs"
SESSION_GROUP_PREFIX = "/etl/sessions/"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per event_id (repeated exports of a line are identical copies).

    Keyed on the id alone, so the shuffle hashes a short key rather than whole
    messages (a whole-row ``distinct`` measured slower on long lines); unused
    columns are pruned from the aggregate by the optimizer.
    """
    return lines.dropDuplicates(["event_id"])


def event_time(col: str = "event_time_ms"):
    return F.timestamp_millis(F.col(col))


def log_stream_scan(lines: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Every distinct line of every stream with its time and 1-based position in (ts, seq) order."""
    rows = lines.select(
        "log_group", "log_stream", "event_id", event_time().alias("ts"), "seq", "message"
    )
    ranked = position_within(rows, ["log_group", "log_stream"], "ts", ["seq", "event_id"], "pos", bucket_seconds)
    return ranked.select("log_group", "log_stream", "pos", "event_id", "ts", "seq", "message")


def log_group_list(lines: DataFrame, prefix: str = SESSION_GROUP_PREFIX) -> DataFrame:
    """Distinct log groups whose name starts with ``prefix`` (case-sensitive)."""
    return lines.select("log_group").where(F.col("log_group").startswith(prefix)).distinct()


def _millis(t) -> "F.Column":
    return F.unix_millis(F.lit(t).cast("timestamp"))


def session_lines(lines: DataFrame, prefix: str = SESSION_GROUP_PREFIX, start=None, end=None,
                  distinct: bool = True) -> DataFrame:
    """Driver/executor lines of cluster sessions, cleaned and typed.

    The optional window [start, end) is applied to the raw event time, so it reaches the
    Parquet scan.  With ``distinct=False`` copies of a line stay, for callers that remove
    them after filtering.

    Columns: event_id, session_uuid, log_group, log_stream, seq, ts, event_time_ms,
    ingestion_time_ms, level, message.
    """
    kept = lines.where(F.col("log_group").startswith(prefix)) if prefix else lines
    if start is not None:
        kept = kept.where(F.col("event_time_ms") >= _millis(start))
    if end is not None:
        kept = kept.where(F.col("event_time_ms") < _millis(end))
    msg = clean_log_message(F.col("message"))
    return (distinct_lines(kept) if distinct else kept).select(
        "event_id",
        session_uuid_of_stream(F.col("log_stream")).alias("session_uuid"),
        "log_group",
        "log_stream",
        "seq",
        event_time().alias("ts"),
        "event_time_ms",
        "ingestion_time_ms",
        log_level(msg).alias("level"),
        msg.alias("message"),
    )


def contains_join(left: DataFrame, text_col: str, right: DataFrame, pattern_col: str) -> DataFrame:
    """Rows of ``left`` x ``right`` where ``left[text_col]`` contains ``right[pattern_col]``.

    Done as an equi-join: every substring of the text with a length that some pattern
    has is a join key.  Only the distinct pattern lengths reach the Spark driver.
    """
    lengths = sorted(
        r[0] for r in right.select(F.length(pattern_col).alias("n")).where("n > 0").distinct().collect()
    )
    if not lengths:
        return left.join(right, F.lit(False))
    text = F.col(text_col)
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def windows(k: int):
        fits = F.filter(starts, lambda s: s + F.lit(k - 1) <= n)
        return F.transform(fits, lambda s: F.substring(text, s, k))

    cands = F.flatten(F.array(*[windows(k) for k in lengths]))
    exploded = left.withColumn("__cand", F.explode(F.array_distinct(cands)))
    return exploded.join(right, exploded["__cand"] == right[pattern_col], "inner").drop("__cand")


def session_uuids_from_metrics(samples: DataFrame) -> DataFrame:
    """Distinct session UUIDs: the JobName dimension values of metric samples."""
    name = F.get(F.filter("dimensions", lambda d: d["Name"] == "JobName"), 0)["Value"]
    return samples.select(name.alias("session_uuid")).where(F.col("session_uuid").isNotNull()).distinct()


def session_stream_discovery(lines: DataFrame, samples: DataFrame, prefix: str = SESSION_GROUP_PREFIX) -> DataFrame:
    """For each session UUID, the session streams whose name contains it."""
    streams = lines.where(F.col("log_group").startswith(prefix)).select("log_group", "log_stream").distinct()
    found = contains_join(streams, "log_stream", session_uuids_from_metrics(samples), "session_uuid")
    return found.select("session_uuid", "log_group", "log_stream")


def session_log_scan(
    lines: DataFrame,
    start=None,
    end=None,
    prefix: str = SESSION_GROUP_PREFIX,
    bucket_seconds: int = 60,
) -> DataFrame:
    """All lines of each session within [start, end), merged by time, with a per-session position."""
    rows = session_lines(lines, prefix, start, end, distinct=False)
    ranked = position_within(rows, ["session_uuid"], "ts", ["log_stream", "seq", "event_id"], "pos", bucket_seconds)
    return ranked.select("session_uuid", "pos", "event_id", "ts", "log_group", "log_stream", "message")
