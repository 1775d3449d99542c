"""The streaming jobs and runners that drive them to completion over a folder of input files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import dbt as dbt_ops
from runlens.operators import metrics as mops
from runlens.plans.warehouse import Warehouse
from runlens.session import ensure_utc, new_output_dir
from runlens.sources.tables import SCHEMAS, table_path



def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An input table read as a stream with the declared schema.

    The table is ``<folder>/<name>.parquet``: a directory of part files that keeps
    growing, or a single file; new files that match are picked up as they land.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def upsert(wh: Warehouse, table: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` (insert the rest); rerunning is harmless."""
    if not wh.exists(table):
        wh.replace(table, updates)
        return
    kept = wh.table(table).join(updates.select(*keys), keys, "left_anti")
    wh.replace(table, kept.unionByName(updates))


# ---------------------------------------------------------------- clean line ingest

CLEAN_COLUMNS = ["event_id", "event_time", "ingestion_time", "log_group", "log_stream", "seq", "message"]


def clean_lines(stream: DataFrame) -> DataFrame:
    """Typed lines with their UTC event date (the partition of the clean table)."""
    return stream.select(
        "event_id",
        F.timestamp_millis("event_time_ms").alias("event_time"),
        F.timestamp_millis("ingestion_time_ms").alias("ingestion_time"),
        "log_group", "log_stream", "seq", "message",
        F.to_date(F.timestamp_millis("event_time_ms")).alias("event_date"),
    )


def append_unseen_lines(wh: Warehouse, table: str, batch: DataFrame) -> None:
    """Append the batch's lines whose event_id the clean table does not hold yet.

    Copies of a line share its event time, so only the table partitions of the
    batch's event dates are read for the comparison; nothing is dropped for being
    late, and a replayed batch appends nothing.
    """
    rows = batch.dropDuplicates(["event_id"])
    if not wh.exists(table):
        rows.write.partitionBy("event_date").saveAsTable(wh.qualified(table))
        return
    dates = [r[0] for r in rows.select("event_date").distinct().collect()]
    held = wh.table(table).where(F.col("event_date").isin(dates)).select("event_id")
    rows.join(held, "event_id", "left_anti").write.mode("append").partitionBy("event_date").saveAsTable(
        wh.qualified(table))


def start_line_ingest(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                      table: str = "clean_lines", available_now: bool = True, files_per_batch: int | None = None):
    """Start the clean-line ingest: lines of any lateness and order, each event_id once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_unseen_lines(wh, table, batch)

    writer = clean_lines(read_stream(spark, folder, "log_lines", files_per_batch)).writeStream.foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- dbt node status

def start_dbt_status(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                     available_now: bool = True):
    """Keep per-node status state and the per-stream status counts current as lines arrive."""
    events = dbt_ops.dbt_events(read_stream(spark, folder, "log_lines"), dedupe=False)
    state = dbt_ops.status_state(events)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(wh, "dbt_node_status", dbt_ops.status_of_state(batch), ["log_group", "log_stream", "unique_id"])
        counts = wh.table("dbt_node_status").groupBy("log_stream", "status").agg(
            F.count(F.lit(1)).alias("nodes"))
        wh.replace("dbt_status_counts", counts)

    writer = state.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- metric minutes

MINUTE_KEY = ["namespace", "metric", "dimset", "minute"]


def minute_samples(stream: DataFrame) -> DataFrame:
    """Samples with a value, keyed by series and UTC minute.

    Dimensions count in any order; of a repeated name, the first value counts."""
    names = F.transform("dimensions", lambda d: d["Name"])
    first = F.filter("dimensions", lambda d, i: F.array_position(names, d["Name"]) == i + 1)
    return stream.select(
        "namespace", "metric",
        F.array_sort(first).alias("dimset"),
        F.window("ts", "1 minute").start.alias("minute"),
        mops.sample_value(F.col("value")).alias("value"),
    ).where(F.col("value").isNotNull())


def write_minute_partials(batch: DataFrame, batch_id: int, path: str) -> None:
    """Per-minute partial sums of one micro-batch, stored under its batch id.

    Rewriting a batch replaces only its own partition, so a replayed batch is not
    counted twice; samples of any lateness simply add a partial to their minute.
    """
    partial = batch.groupBy(*MINUTE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"), F.max("value").alias("m"))
    (partial.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


PARTIAL_SCHEMA = (
    "namespace string, metric string, dimset array<struct<Name: string, Value: string>>, minute timestamp, "
    "n bigint, s double, m double, batch_id bigint"
)


def minutes_from_partials(spark: SparkSession, path: str) -> DataFrame:
    """The per-minute table: all partials of a (series, minute) added up."""
    agg = spark.read.schema(PARTIAL_SCHEMA).parquet(path).groupBy(*MINUTE_KEY).agg(
        F.sum("n").alias("samples"), F.sum("s").alias("sum_value"), F.max("m").alias("max_value"))
    return agg.select(
        "namespace", "metric",
        F.map_from_entries(F.transform("dimset", lambda d: F.struct(d["Name"], d["Value"]))).alias("dimensions"),
        "minute", "samples", "sum_value", (F.col("sum_value") / F.col("samples")).alias("avg_value"), "max_value")


def start_metric_minutes(spark: SparkSession, folder: str, partials: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None):
    """Keep per-minute partials current as samples arrive, in any order."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_minute_partials(batch, batch_id, partials)

    writer = minute_samples(read_stream(spark, folder, "metric_samples", files_per_batch)).writeStream \
        .foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------- run to completion

def _run(spark: SparkSession, job: str, starter, folder: str) -> Warehouse:
    out = new_output_dir(spark, job)
    wh = Warehouse.scratch(spark, prefix="stream")
    query = starter(spark, folder, wh, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return wh


def log_lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the exported lines into the clean line table and return it once caught up."""
    wh = _run(spark, "log_lines_stream_ingest", start_line_ingest, folder)
    return wh.table("clean_lines").select(*CLEAN_COLUMNS)


def dbt_node_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream dbt run lines into live node status counts and return them once caught up."""
    wh = _run(spark, "dbt_node_status_stream", start_dbt_status, folder)
    return wh.table("dbt_status_counts")


def metric_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream metric samples into per-minute roll-ups and return them once caught up."""
    out = new_output_dir(spark, "metric_minute_stream")
    partials = os.path.join(out, "minute_partials")
    spark.createDataFrame([], PARTIAL_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(partials)
    query = start_metric_minutes(spark, folder, partials, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return minutes_from_partials(spark, partials)
