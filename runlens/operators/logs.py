"""Driver and executor log mining: jobs, stages, error signatures, trouble signals.

All extractors are projections and filters over the session line table
(``sources.logs.session_lines``), so they also run on a streaming DataFrame; only
signatures, counts and top-k shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.text import (
    ACTION_CHARS,
    EXAMPLE_CHARS,
    JOB_LINE,
    SCHEDULER_WORDS,
    STAGE_LINE,
    error_signature,
    may_show_signal,
    seconds_from,
    signal_of,
)


def log_levels(lines: DataFrame) -> DataFrame:
    return lines.select("event_id", "log_stream", "level")


def job_lines(lines: DataFrame) -> DataFrame:
    """Finished and failed Spark jobs; retries stay separate rows."""
    m = F.col("message")
    hit = lines.where(m.rlike(JOB_LINE))

    def g(i: int):
        return F.regexp_extract(m, JOB_LINE, i)

    return hit.select(
        "event_id", "session_uuid", "ts",
        g(1).try_cast("bigint").alias("job"),
        g(2).alias("outcome"),
        F.substring(g(3), 1, ACTION_CHARS).alias("action"),
        seconds_from(g(4), g(5)).alias("duration_s"),
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    """Finished and failed Spark stages with kind and callsite."""
    m = F.col("message")
    hit = lines.where(m.rlike(STAGE_LINE))

    def g(i: int):
        return F.regexp_extract(m, STAGE_LINE, i)

    return hit.select(
        "event_id", "session_uuid", "ts",
        g(2).try_cast("bigint").alias("stage"),
        g(1).alias("kind"),
        F.substring(g(3), 1, ACTION_CHARS).alias("callsite"),
        g(4).alias("outcome"),
        seconds_from(g(5), g(6)).alias("duration_s"),
    )


def signal_lines(lines: DataFrame) -> DataFrame:
    """Lines of any level that show one of the six kinds of trouble."""
    sig = signal_of(F.col("message"))
    return (
        lines.select("event_id", "session_uuid", "ts", sig.alias("signal"),
                     F.substring("message", 1, EXAMPLE_CHARS).alias("message"))
        .where(F.col("signal").isNotNull())
    )


def signal_counts(signals: DataFrame) -> DataFrame:
    return signals.groupBy("session_uuid", "signal").agg(F.count(F.lit(1)).alias("count"))


def signature_lines(lines: DataFrame) -> DataFrame:
    """WARN/ERROR lines with their digit-masked text and the start of the message."""
    return lines.where(F.col("level").isin("ERROR", "WARN")).select(
        "event_id", "session_uuid", "log_group", "log_stream", "seq", "ts", "level",
        error_signature(F.col("message")).alias("signature"),
        F.substring("message", 1, EXAMPLE_CHARS).alias("example"),
    )


def telling_lines(lines: DataFrame) -> DataFrame:
    """Every line that ``job_lines``, ``stage_lines``, ``signal_lines`` or ``signature_lines`` keeps, and a few others.

    Plain words tell these lines from the many that none of the four keeps, so a job that needs all four
    writes this short result once and lets each of them read it.
    """
    m = F.col("message")
    found = F.col("level").isin("ERROR", "WARN")
    for word in SCHEDULER_WORDS:
        found = found | m.contains(word)
    return lines.where(found | may_show_signal(m))


def error_signatures(found: DataFrame) -> DataFrame:
    """The output of ``signature_lines`` per session and signature.

    ``min_by`` over (ts, stream, seq) picks the first line's level and example with
    partial aggregation, so a signature repeated millions of times in a hot session
    is combined on the map side.
    """
    o = F.struct("ts", "log_stream", "seq")
    first = F.struct("level", "example")
    return (
        found.groupBy("session_uuid", "signature")
        .agg(
            F.min_by(first, o).alias("first"),
            F.count(F.lit(1)).alias("count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select("session_uuid", "signature", F.col("first.level").alias("level"), "count", "first_ts",
                "last_ts", F.col("first.example").alias("example"))
    )


def slowest_stages(stages: DataFrame, n: int = 15) -> DataFrame:
    """The n longest stages per session, labelled '<kind> <stage> (<callsite>)'."""
    w = Window.partitionBy("session_uuid").orderBy(F.col("duration_s").desc(), F.col("ts").asc(),
                                                    F.col("event_id").asc())
    ranked = stages.where(F.col("duration_s").isNotNull()).withColumn("rank", F.row_number().over(w))
    label = F.format_string("%s %s (%s)", F.col("kind"), F.col("stage").cast("string"), F.col("callsite"))
    return ranked.where(F.col("rank") <= n).select(
        "session_uuid", F.col("rank").cast("int").alias("rank"), "event_id", label.alias("label"), "duration_s"
    )


def signature_distinct_approx(found: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per log group and UTC day: WARN/ERROR lines and an estimate of distinct signatures."""
    return (
        found.groupBy("log_group", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("signature", rsd).alias("signatures_approx"),
        )
    )


def late_lines(lines: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per log group, stream and UTC day: lines, lines ingested late, and the worst lateness in hours."""
    lag = F.col("ingestion_time_ms") - F.col("event_time_ms")
    return lines.groupBy("log_group", "log_stream", F.to_date(F.timestamp_millis("event_time_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag > late_after_ms).alias("late_lines"),
        (F.max(lag) / 3_600_000.0).alias("max_lateness_h"),
    )
