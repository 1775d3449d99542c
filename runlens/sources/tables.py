"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOG_LINES = _struct(
    ("event_id", S), ("event_time_ms", L), ("ingestion_time_ms", L), ("log_group", S),
    ("log_stream", S), ("seq", L), ("message", S),
)
RUNS = _struct(("log_stream", S), ("log_group", S), ("session_name", S))
DIMENSION = _struct(("Name", S), ("Value", S))
METRIC_SAMPLES = _struct(
    ("ts", TS), ("namespace", S), ("metric", S), ("dimensions", T.ArrayType(DIMENSION, True)), ("value", D)
)
EVENTLOG_LINES = _struct(("file_path", S), ("line_number", L), ("value", S))

HEADERS_OLD = _struct(("processedAt", L), ("source", S))
HEADERS_SHADOW = _struct(("processedAt", L), ("source", S), ("processedAt_ts", TS))
HEADERS_FINAL = _struct(("source", S), ("processedAt", TS))


def migrated_table(headers: T.StructType) -> T.StructType:
    return _struct(
        ("record_id", L), ("headers", headers), ("kind", S), ("account_ref", S), ("amount", D),
        ("tags", T.ArrayType(S, True)), ("body", S), ("event_date", T.DateType()),
    )


LANDING_EVENTS = migrated_table(HEADERS_OLD)
AUDIT_EVENTS = migrated_table(HEADERS_SHADOW)
CATALOG_FIELDS = _struct(("db_name", S), ("table_name", S), ("field_path", S), ("data_type", S))
MIGRATION_CONTROL = _struct(
    ("table_name", S), ("status", S), ("source_count", L), ("backup_count", L), ("converted_count", L),
    ("pending_count", L), ("last_delta_rows", L), ("prepare_time", TS), ("last_convert_time", TS),
    ("finalize_time", TS), ("last_error", S), ("updated_at", TS),
)
TABLES_TO_MIGRATE = _struct(
    ("table_name", S), ("status", S), ("start_time", TS), ("end_time", TS), ("record_count", L)
)

SCHEMAS: dict[str, T.StructType] = {
    "log_lines": LOG_LINES,
    "runs": RUNS,
    "metric_samples": METRIC_SAMPLES,
    "eventlog_lines": EVENTLOG_LINES,
    "landing_events": LANDING_EVENTS,
    "audit_events": AUDIT_EVENTS,
    "audit_events_backup": AUDIT_EVENTS,
    "catalog_fields": CATALOG_FIELDS,
    "migration_control": MIGRATION_CONTROL,
    "tables_to_migrate": TABLES_TO_MIGRATE,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
