"""dbt run analytics: typed events from raw run-stream lines and the per-node fold.

A dbt run writes one JSON object per line (``{"info": {...}, "data": {...}}``) mixed
with plain text.  A line is an event when it is a JSON object with an ``info`` key.
Nodes (models, tests, seeds, snapshots) are folded from all events that name them;
"last" means last in (event_time_ms, seq) order of the raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.text import clean_dbt_msg
from runlens.sources.logs import DBT_GROUP, distinct_lines

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


INFO = T.StructType(_s("ts", "level", "code", "name", "invocation_id", "thread", "msg"))
NODE_INFO = T.StructType(
    _s("unique_id", "node_name", "resource_type", "materialized", "node_path", "node_status",
       "node_started_at", "node_finished_at")
    + [T.StructField("node_relation", T.StructType(_s("relation_name")), True)]
)
DATA = T.StructType(
    [T.StructField("execution_time", D, True), T.StructField("index", L, True), T.StructField("total", L, True)]
    + _s("status", "version", "v")
    + [T.StructField("node_info", NODE_INFO, True)]
)
EVENT = T.StructType([T.StructField("info", INFO, True), T.StructField("data", DATA, True)])

# Final node statuses; any of them wins over an interim one such as 'started'.
TERMINAL_STATUSES = ["success", "error", "fail", "skipped", "pass", "warn"]


def is_dbt_event(message: Column) -> Column:
    """True when the line is one strict JSON object with an ``info`` key, white space around it aside.

    Read as the only element of an array, a line with a second value or trailing text does not parse.
    """
    alone = F.from_json(
        F.concat(F.lit("["), message, F.lit("]")), "array<struct<info:string>>", {"allowSingleQuotes": "false"}
    )
    return F.coalesce((F.size(alone) == 1) & F.array_contains(F.json_object_keys(message), "info"), F.lit(False))


def nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def dated(c: Column) -> Column:
    """The time that a text names, null if it names no date: a time of day alone would be read as today's."""
    return F.when(c.rlike(r"^\s*\d{4}-\d\d-\d\d"), F.try_to_timestamp(c))


def parse_dbt_lines(lines: DataFrame, group: str = DBT_GROUP) -> DataFrame:
    """dbt lines with ``is_event`` and the parsed fields, or the text of a rejected line."""
    raw = lines.where(F.col("log_group") == group)
    ok = is_dbt_event(F.col("message"))
    parsed = F.when(ok, F.from_json("message", EVENT))
    data_keys = F.json_object_keys(F.get_json_object("message", "$.data"))
    return raw.select(
        "event_id", "log_group", "log_stream", "seq", "event_time_ms",
        ok.alias("is_event"),
        parsed.alias("ev"),
        F.when(~ok, F.col("message")).alias("rejected_text"),
        F.coalesce(ok & F.array_contains(data_keys, "execution_time"), F.lit(False)).alias("has_exec_time"),
    )


def dbt_events(lines: DataFrame, group: str = DBT_GROUP, dedupe: bool = True) -> DataFrame:
    """Typed dbt events with the raw line's order columns and the node key.

    Without ``dedupe`` copies of a line stay; folds by minimum, maximum or last value give the same with them.
    """
    events = typed_lines(parse_dbt_lines(lines, group)).where("is_event").drop("is_event", "rejected_text")
    return distinct_lines(events) if dedupe else events


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Every parsed line with ``is_event`` and the typed event columns (null on rejected lines)."""
    info, data = F.col("ev.info"), F.col("ev.data")
    ni = data["node_info"]
    return parsed.select(
        "event_id", "log_group", "log_stream", "seq", "event_time_ms", "is_event",
        # a time without a date would be read as today's
        F.when(info["ts"].rlike(r"^\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d"), F.try_to_timestamp(info["ts"])).alias("ts"),
        info["level"].alias("level"),
        info["code"].alias("code"),
        info["name"].alias("event_name"),
        info["invocation_id"].alias("invocation_id"),
        info["thread"].alias("thread"),
        F.when(F.col("is_event"), clean_dbt_msg(info["msg"])).alias("msg"),
        F.coalesce(nonempty(ni["unique_id"]), nonempty(ni["node_name"])).alias("unique_id"),
        ni.alias("node_info"),
        data["execution_time"].alias("execution_time"),
        data["index"].alias("idx"),
        data["total"].alias("total"),
        F.coalesce(nonempty(data["version"]), nonempty(data["v"])).alias("version"),
        "has_exec_time",
        "rejected_text",
    )


EVENT_COLUMNS = [
    "event_id", "log_group", "log_stream", "seq", "ts", "level", "code", "event_name",
    "invocation_id", "thread", "msg", "unique_id",
]


def order_key() -> Column:
    """Order of raw lines within a stream: event time, then position, then id."""
    return F.struct(F.col("event_time_ms"), F.col("seq"), F.col("event_id"))


def rejected_lines(lines: DataFrame, group: str = DBT_GROUP) -> DataFrame:
    """Per dbt stream, the count of lines that are not dbt events (streams with zero included)."""
    p = distinct_lines(parse_dbt_lines(lines, group).select("event_id", "log_group", "log_stream", "is_event"))
    return p.groupBy("log_group", "log_stream").agg(F.count_if(~F.col("is_event")).alias("rejected"))


def status_state(events: DataFrame) -> DataFrame:
    """Per node, the latest terminal and latest other status with their line order.

    Both are ``max`` of (order, status) structs, so the state merges associatively
    and a repeated line changes nothing: a stream can keep it per node and fold
    new lines in as they arrive.
    """
    st = F.lower(F.col("node_info.node_status"))
    valid = st.isNotNull() & (st != "") & (st != "none")
    pair = F.struct(order_key().alias("o"), st.alias("s"))
    return events.where(F.col("unique_id").isNotNull()).groupBy("log_group", "log_stream", "unique_id").agg(
        F.max(F.when(valid & st.isin(TERMINAL_STATUSES), pair)).alias("terminal"),
        F.max(F.when(valid, pair)).alias("other"),
    )


def status_of_state(state: DataFrame) -> DataFrame:
    return state.select("log_group", "log_stream", "unique_id",
                        F.coalesce(F.col("terminal.s"), F.col("other.s"), F.lit("unknown")).alias("status"))


def fold_nodes(events: DataFrame) -> DataFrame:
    """One row per (log_group, log_stream, unique_id) folded from all of the node's events.

    A single hash/sort aggregate: every "last" value is a ``max_by`` over the line
    order, restricted to the events that qualify, so no window or sort of raw rows
    is needed and partial aggregation happens before the shuffle.
    """
    ev = events.where(F.col("unique_id").isNotNull())
    ni = F.col("node_info")
    o = order_key()

    def last_nonempty(c: Column) -> Column:
        return F.max_by(c, F.when(nonempty(c).isNotNull(), o))

    st = F.lower(ni["node_status"])
    valid = st.isNotNull() & (st != "") & (st != "none")
    terminal = valid & st.isin(TERMINAL_STATUSES)
    result = F.struct(F.col("execution_time"), F.col("msg"), F.col("idx"), F.col("total"))
    agg = ev.groupBy("log_group", "log_stream", "unique_id").agg(
        last_nonempty(ni["node_name"]).alias("node_name"),
        last_nonempty(ni["resource_type"]).alias("resource_type"),
        last_nonempty(ni["materialized"]).alias("materialized"),
        last_nonempty(ni["node_path"]).alias("node_path"),
        last_nonempty(ni["node_relation"]["relation_name"]).alias("relation"),
        F.min(nonempty(ni["node_started_at"])).alias("started_raw"),
        F.max(nonempty(ni["node_finished_at"])).alias("finished_raw"),
        F.max_by(st, F.when(terminal, o)).alias("terminal_status"),
        F.max_by(st, F.when(valid, o)).alias("other_status"),
        F.max_by(result, F.when(F.col("has_exec_time"), o)).alias("result"),
    )
    started, finished = dated(F.col("started_raw")), dated(F.col("finished_raw"))
    span = (F.unix_micros(finished) - F.unix_micros(started)) / F.lit(1_000_000.0)
    return agg.select(
        "log_group", "log_stream", "unique_id", "node_name", "resource_type", "materialized",
        "node_path", "relation",
        F.coalesce("terminal_status", "other_status", F.lit("unknown")).alias("status"),
        started.alias("started_at"),
        finished.alias("finished_at"),
        F.col("result.execution_time").alias("execution_time"),
        F.coalesce(F.col("result.execution_time"), span).alias("duration_s"),
        F.col("result.idx").alias("idx"),
        F.col("result.total").alias("total"),
        F.col("result.msg").alias("message"),
    )


def error_events(events: DataFrame) -> DataFrame:
    """Warning and error events, plus every event of a node whose status is error or fail."""
    st = F.lower(F.col("node_info.node_status"))
    keep = F.col("level").isin("error", "warning", "warn") | st.isin("error", "fail")
    return events.where(F.coalesce(keep, F.lit(False))).select(
        "event_id", "log_group", "log_stream", "ts", "level", "code", "event_name",
        F.col("node_info.node_name").alias("node"),
        F.col("msg").alias("message"),
    )


def run_summary(events: DataFrame) -> DataFrame:
    """One summary row per run stream: invocation, version, command, time span, counts."""
    o = order_key()
    agg = events.groupBy("log_group", "log_stream").agg(
        F.min_by("invocation_id", F.when(nonempty(F.col("invocation_id")).isNotNull(), o)).alias("invocation_id"),
        F.min_by("version", F.when(F.col("event_name") == "MainReportVersion", o)).alias("dbt_version"),
        F.min_by("msg", F.when(F.col("event_name") == "MainReportArgs", o)).alias("command"),
        F.min("ts").alias("first_event"),
        F.max("ts").alias("last_event"),
        F.count(F.lit(1)).alias("total_events"),
        # one distinct aggregate plans as a pre-aggregation by (stream, node key), with no row
        # expansion, and keeps the events to a single scan and de-duplication
        F.count_distinct("unique_id").alias("total_nodes"),
    )
    wall = (F.unix_micros("last_event") - F.unix_micros("first_event")) / F.lit(1_000_000.0)
    return agg.select(
        "log_group", "log_stream", "invocation_id", "dbt_version", "command", "first_event",
        "last_event", wall.alias("wall_time_s"), "total_events", "total_nodes",
    )


def status_counts(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("log_group", "log_stream", "status").agg(F.count(F.lit(1)).alias("nodes"))


def timeline(nodes: DataFrame) -> DataFrame:
    """Gantt intervals: nodes with both start and finish."""
    return nodes.where(F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()).select(
        "log_group", "log_stream", "unique_id",
        F.coalesce("node_name", "unique_id").alias("label"),
        "started_at", "finished_at", "status", "duration_s", "materialized", "message",
    )


def slowest_nodes(nodes: DataFrame, n: int = 15) -> DataFrame:
    """The n longest nodes with a known duration per run stream.

    ``row_number() <= n`` plans as a WindowGroupLimit, which trims each key to n rows
    on the map side before the shuffle.
    """
    w = Window.partitionBy("log_group", "log_stream").orderBy(
        F.col("duration_s").desc(), F.col("started_at").asc_nulls_last(), F.col("unique_id").asc()
    )
    ranked = nodes.where(F.col("duration_s").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "log_group", "log_stream", F.col("rank").cast("int").alias("rank"), "unique_id",
        F.coalesce("node_name", "unique_id").alias("label"), "duration_s",
    )


def node_history(nodes: DataFrame) -> DataFrame:
    """Per node key across all run streams: runs, failures, and typical and worst duration.

    ``percentile_approx`` keeps a bounded sketch per node, so a model that ran in
    thousands of streams is summarised without gathering its durations in one place.
    """
    failed = F.col("status").isin("error", "fail")
    return nodes.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed_runs"),
        F.max_by("status", F.struct("started_at", "log_stream")).alias("last_status"),
        F.percentile_approx("duration_s", 0.5, 10_000).alias("median_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.max_by("log_stream", F.struct("duration_s", "log_stream")).alias("slowest_stream"),
    )
