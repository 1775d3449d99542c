"""Spark event-log files read as text, one JSON event per line.

An application's log may roll over several files (``events_<n>_<app id>``); lines
are ordered by file index, then line number.  Lines that are not JSON objects with
an ``Event`` name (for example the cut-off last line of an application that never
ended) are kept aside as bad lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Every event field the analyses read, as one schema: absent fields are null.
EVENT_SCHEMA = _st(
    ("Event", S),
    ("Spark Version", S),
    ("App Name", S), ("App ID", S), ("User", S), ("Timestamp", L),
    ("Job ID", L), ("Submission Time", L), ("Completion Time", L), ("Stage IDs", T.ArrayType(L)),
    ("Properties", T.MapType(S, S)), ("Job Result", _st(("Result", S))),
    ("Stage ID", L), ("Stage Attempt ID", L),
    ("Task End Reason", _st(("Reason", S))),
    ("Task Info", _st(("Task ID", L), ("Executor ID", S), ("Host", S), ("Launch Time", L), ("Finish Time", L),
                      ("Failed", B), ("Killed", B))),
    ("Task Metrics", _st(
        ("Executor Run Time", L), ("JVM GC Time", L), ("Memory Bytes Spilled", L), ("Disk Bytes Spilled", L),
        ("Shuffle Read Metrics", _st(("Remote Bytes Read", L), ("Local Bytes Read", L))),
        ("Shuffle Write Metrics", _st(("Shuffle Bytes Written", L))),
    )),
    ("Stage Info", _st(("Stage ID", L), ("Stage Attempt ID", L), ("Stage Name", S), ("Number of Tasks", L),
                       ("Submission Time", L), ("Completion Time", L))),
    ("Executor ID", S), ("Executor Info", _st(("Host", S), ("Total Cores", L))),
    ("executionId", L), ("description", S), ("physicalPlanDescription", S), ("time", L), ("errorMessage", S),
)

SQL_PREFIX = "org.apache.spark.sql.execution.ui."
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
LOG_START = "SparkListenerLogStart"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
SQL_START = SQL_PREFIX + "SparkListenerSQLExecutionStart"
SQL_END = SQL_PREFIX + "SparkListenerSQLExecutionEnd"
SQL_ADAPTIVE = SQL_PREFIX + "SparkListenerSQLAdaptiveExecutionUpdate"


def app_id_of(path: Column) -> Column:
    return F.regexp_extract(path, r"eventlog_v2_([^/]+)", 1)


def file_index_of(path: Column) -> Column:
    return F.regexp_extract(path, r"events_([0-9]+)_[^/]*$", 1).try_cast("bigint")


def read_eventlog_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw event-log files as (file_path, line_number, value), for logs on a file system.

    A line's number is its position in its file: lines are ordered by the start of
    the split they were read from, then by their order within the split, which is
    the order the reader produced them in.  Files roll over at a bounded size, so
    numbering one file in one window task is bounded too.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    w = Window.partitionBy("file_path").orderBy("block", "pos")
    return text.select("file_path", (F.row_number().over(w) - 1).cast("bigint").alias("line_number"), "value")


def parse_events(lines: DataFrame) -> DataFrame:
    """Lines with app_id, file index, ``is_event`` and the parsed event struct ``e``."""
    parsed = F.from_json("value", EVENT_SCHEMA)
    # read as the only element of an array, a line with a second value or trailing text does not parse
    alone = F.from_json(
        F.concat(F.lit("["), "value", F.lit("]")), "array<struct<Event:string>>", {"allowSingleQuotes": "false"}
    )
    # the parser also turns a number into text; a name that is none is told by the same field read as a variant
    name = F.get(alone, 0)["Event"]
    number_like = name.rlike(r"^(-?[0-9.eE+-]+|true|false|[\[{].*)$")
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), "$.Event", "variant"))
    named = name.isNotNull() & F.when(number_like, F.coalesce(kind == "STRING", F.lit(False))).otherwise(True)
    return lines.select(
        app_id_of(F.col("file_path")).alias("app_id"),
        "file_path",
        file_index_of(F.col("file_path")).alias("file_idx"),
        "line_number",
        "value",
        parsed.alias("e"),
        F.coalesce((F.size(alone) == 1) & named, F.lit(False)).alias("is_event"),
    )


def order() -> Column:
    """Order of lines within an application across its rolling files."""
    return F.struct(F.col("file_idx"), F.col("line_number"))


def events(lines: DataFrame) -> DataFrame:
    return parse_events(lines).where("is_event")


def may_hold(value: Column, names: tuple[str, ...]) -> Column:
    """A test on the raw line that every event named in ``names`` passes.

    An event name is a JSON string of letters and dots, so it appears in the line
    literally unless some character is written as a ``\\u`` escape; lines with
    neither the name nor any such escape cannot be that event.
    """
    cond = value.contains("\\u")
    for name in names:
        cond = cond | value.contains(name)
    return cond


def of_kind(parsed: DataFrame, *names: str) -> DataFrame:
    """Events named ``names`` among parsed lines.

    The raw-text test is applied before the JSON test, so on the output of
    ``parse_events`` only lines that may hold these events are parsed at all; a
    branch reading job or SQL events skips the far more numerous task events.
    """
    return parsed.where(may_hold(F.col("value"), names)).where(
        F.col("is_event") & F.col("e.Event").isin(*names))
