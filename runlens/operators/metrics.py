"""Cluster metric analytics: series, per-period roll-ups, own/roll-up fallback, reports.

Raw samples carry a list of dimensions (``JobName`` = session UUID, ``JobRunId`` =
session name or ``ALL`` for the job roll-up, optional ``Type``).  Every session is
analysed at once: a session's rows are its own series plus the ``ALL`` series of
its job names.  Metric selectors (a name substring and a stat) are matched with a
projection that explodes the matching selector names, so there is no theta join,
and the own/roll-up choice is a single grouped aggregate per (session, selector).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "ALL"
GLUE = "Glue"
OBSERVABILITY = "Glue Observability"
COUNTER_MARKERS = [".error.", ".succeed.", ".aggregate."]


def dimension(name: str) -> Column:
    """Value of the first dimension called ``name``, else null."""
    return F.get(F.filter("dimensions", lambda d: d["Name"] == name), 0)["Value"]


def kind_of(metric: Column, type_: Column) -> Column:
    """'count' or 'gauge': the Type dimension if valid, else by the metric name."""
    by_name = F.lit(False)
    for marker in COUNTER_MARKERS:
        by_name = by_name | metric.contains(marker)
    return F.when(type_.isin("count", "gauge"), type_).when(by_name, "count").otherwise("gauge")


def sample_value(c: Column) -> Column:
    """A sample's value, with NaN read as missing like null."""
    return F.when(~F.isnan(c), c)


def flatten(samples: DataFrame) -> DataFrame:
    """Samples with job_name, job_run_id, type, kind and a sorted dimension set (NaN values as null)."""
    return samples.select(
        "ts", "namespace", "metric",
        dimension("JobName").alias("job_name"),
        dimension("JobRunId").alias("job_run_id"),
        dimension("Type").alias("type"),
        F.array_sort("dimensions").alias("dimset"),
        sample_value(F.col("value")).alias("value"),
    ).withColumn("kind", kind_of(F.col("metric"), F.col("type")))


SERIES_KEY = ["namespace", "metric", "job_name", "job_run_id", "type"]


def series(samples: DataFrame) -> DataFrame:
    """Distinct metric series with their kind."""
    return flatten(samples).select(*SERIES_KEY, "kind").distinct()


def bucket(ts: Column, period: int) -> Column:
    """ts floored to a multiple of ``period`` seconds since the epoch."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(period * 1_000_000)))


def period_groups(samples: DataFrame, period: int = 60, by_dimensions: bool = True) -> DataFrame:
    """One row per (dimension set, period) with count, sum, mean and max of its non-null values.

    Without ``by_dimensions``, series of one job run that differ in other dimensions are taken together.

    Groups whose values are all missing are kept with count 0; the roll-up drops them.
    """
    flat = flatten(samples).withColumn("ts", bucket(F.col("ts"), period))
    dimensions = ["dimset"] if by_dimensions else []
    return flat.groupBy("namespace", "metric", *dimensions, "job_name", "job_run_id", "kind", "ts").agg(
        F.count("value").alias("n"), F.sum("value").alias("s"), F.avg("value").alias("a"), F.max("value").alias("m")
    )


def rollup_of_groups(groups: DataFrame) -> DataFrame:
    """Sum for counters, Average and Maximum for gauges, from the period groups with data."""
    stats = F.when(
        F.col("kind") == "count", F.array(F.struct(F.lit("Sum").alias("stat"), F.col("s").alias("value")))
    ).otherwise(
        F.array(
            F.struct(F.lit("Average").alias("stat"), F.col("a").alias("value")),
            F.struct(F.lit("Maximum").alias("stat"), F.col("m").alias("value")),
        )
    )
    return groups.where(F.col("n") > 0).select(
        "namespace", "metric", "job_name", "job_run_id", "kind", "ts", F.inline(stats)
    )


def rollup(samples: DataFrame, period: int = 60) -> DataFrame:
    """Per-period statistics of every dimension set: Sum for counters, Average and Maximum for gauges.

    Columns: namespace, metric, job_name, job_run_id, kind, ts, stat, value.
    """
    return rollup_of_groups(period_groups(samples, period))


def session_jobs(samples: DataFrame) -> DataFrame:
    """Distinct (session, job_name) of every session's own series."""
    return (
        samples.select(dimension("JobRunId").alias("session"), dimension("JobName").alias("job_name"))
        .where(F.col("session").isNotNull() & (F.col("session") != ALL))
        .distinct()
    )


def sessions(samples: DataFrame) -> DataFrame:
    return session_jobs(samples).select("session").distinct()


def scope(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Give every row its session: own rows by job_run_id, ALL rows once per session of their job name."""
    own = rows.where(F.col("job_run_id") != ALL).withColumn("session", F.col("job_run_id")).withColumn(
        "own", F.lit(True)
    )
    shared = rows.where(F.col("job_run_id") == ALL).join(jobs, "job_name", "inner").withColumn("own", F.lit(False))
    return own.unionByName(shared)


def series_discovery(samples: DataFrame) -> DataFrame:
    """Each session's own series in both namespaces plus the ALL series of its job names."""
    found = scope(series(samples), session_jobs(samples))
    return found.select("session", *SERIES_KEY, "own").distinct()


def coverage(samples: DataFrame) -> DataFrame:
    """Per session: sorted own job names, series per namespace, observability present."""
    disc = series_discovery(samples)
    out = disc.groupBy("session").agg(
        F.sort_array(F.collect_set(F.when(F.col("own"), F.col("job_name")))).alias("job_names"),
        F.count_if(F.col("namespace") == GLUE).alias("glue_series"),
        F.count_if(F.col("namespace") == OBSERVABILITY).alias("observability_series"),
    )
    return out.withColumn("has_observability", F.col("observability_series") > 0)


def metric_stats(roll: DataFrame) -> DataFrame:
    """Statistics of every (namespace, metric, job_run_id) series over its roll-up rows."""
    avg_like = F.col("stat").isin("Average", "Sum")
    v = F.col("value")
    agg = roll.groupBy("namespace", "metric", F.col("job_run_id").alias("series")).agg(
        F.count_if(avg_like).alias("datapoints"),
        F.min(F.when(avg_like, v)).alias("min"),
        F.avg(F.when(avg_like, v)).alias("avg"),
        F.max(F.when(F.col("stat") == "Maximum", v)).alias("max_of_max"),
        F.max(F.when(avg_like, v)).alias("max_of_avg"),
        F.max_by(v, F.when(avg_like, F.struct("ts", "job_name", "value"))).alias("last"),
        F.sum(F.when(F.col("stat") == "Sum", v)).alias("total"),
    )
    return agg.select(
        "namespace", "metric", "series", "datapoints", "min", "avg",
        F.coalesce("max_of_max", "max_of_avg").alias("max"), "last", "total",
    )


@dataclass(frozen=True)
class Selector:
    """Points whose metric name contains ``contains`` and whose stat is ``stat``."""

    name: str
    contains: str
    stat: str
    reducer: str = "max"  # max, mean or sum


# The values of the session report: name substring, stat and reducer of each.
SUMMARY_SELECTORS = [
    Selector("peak_allocated", "numberAllExecutors", "Maximum", "max"),
    Selector("peak_needed", "numberMaxNeededExecutors", "Maximum", "max"),
    Selector("util_avg", "workerUtilization", "Average", "mean"),
    Selector("util_max", "workerUtilization", "Maximum", "max"),
    Selector("stage_skew_max", "skewness.stage", "Maximum", "max"),
    Selector("job_skew_max", "skewness.job", "Maximum", "max"),
    Selector("driver_heap_max", "driver.jvm.heap.used", "Maximum", "max"),
    Selector("driver_heap_share_max", "driver.jvm.heap.usage", "Maximum", "max"),
    Selector("executor_heap_max", "ALL.jvm.heap.used", "Maximum", "max"),
    Selector("cpu_avg", "driver.system.cpuSystemLoad", "Average", "mean"),
    Selector("cpu_max", "driver.system.cpuSystemLoad", "Maximum", "max"),
    Selector("shuffle_written", "aggregate.shuffleBytesWritten", "Sum", "sum"),
    Selector("shuffle_local_read", "aggregate.shuffleLocalBytesRead", "Sum", "sum"),
    Selector("store_read", "s3.filesystem.read_bytes", "Sum", "sum"),
    Selector("store_written", "s3.filesystem.write_bytes", "Sum", "sum"),
    Selector("records_read", "aggregate.recordsRead", "Sum", "sum"),
    Selector("bytes_read", "aggregate.bytesRead", "Sum", "sum"),
    Selector("tasks_completed", "aggregate.numCompletedTasks", "Sum", "sum"),
    Selector("tasks_failed", "aggregate.numFailedTasks", "Sum", "sum"),
    Selector("tasks_killed", "aggregate.numKilledTasks", "Sum", "sum"),
    Selector("stages_completed", "aggregate.numCompletedStages", "Sum", "sum"),
    Selector("task_time_ms", "aggregate.elapsedTime", "Sum", "sum"),
    Selector("disk_spill_max", "BlockManager.disk.diskSpaceUsed", "Maximum", "max"),
]

# Dashboard traces: selector, unit scale; the last three need observability rows.
PANEL_TRACES = [
    (Selector("allocated", "numberAllExecutors", "Average"), 1.0),
    (Selector("needed", "numberMaxNeededExecutors", "Average"), 1.0),
    (Selector("driver_heap_gb", "driver.jvm.heap.used", "Average"), 1.0 / 1024**3),
    (Selector("executor_heap_gb", "ALL.jvm.heap.used", "Average"), 1.0 / 1024**3),
    (Selector("driver_cpu", "driver.system.cpuSystemLoad", "Average"), 1.0),
    (Selector("store_read_mb", "s3.filesystem.read_bytes", "Sum"), 1.0 / 1024**2),
    (Selector("store_write_mb", "s3.filesystem.write_bytes", "Sum"), 1.0 / 1024**2),
    (Selector("shuffle_written_mb", "aggregate.shuffleBytesWritten", "Sum"), 1.0 / 1024**2),
    (Selector("utilization_pct", "workerUtilization", "Average"), 100.0),
    (Selector("stage_skew", "skewness.stage", "Maximum"), 1.0),
    (Selector("job_skew", "skewness.job", "Maximum"), 1.0),
]
OBSERVABILITY_TRACES = {"utilization_pct", "stage_skew", "job_skew"}

EXECUTORS_AVERAGE = Selector("executors_avg", "numberAllExecutors", "Average", "mean")


def select_points(scoped: DataFrame, selectors: list[Selector]) -> DataFrame:
    """Scoped roll-up rows tagged with every selector they match (one row per match).

    The test on the metric name alone is stated first: it reaches the scan of the raw samples.
    """
    name = F.col("metric")
    wanted = reduce(or_, [name.contains(part) for part in dict.fromkeys(s.contains for s in selectors)])
    tags = F.array_compact(
        F.array(
            *[
                F.when(F.col("metric").contains(s.contains) & (F.col("stat") == s.stat), F.lit(s.name))
                for s in selectors
            ]
        )
    )
    return scoped.where(wanted).withColumn("selector", F.explode(tags))


def fallback_choice(points: DataFrame) -> DataFrame:
    """Per (session, selector): whether the session's own points are used, and reductions of both sides.

    Own points win if their absolute sum is positive; else the roll-up points if
    theirs is; else own points if any exist; else the roll-up points.
    """
    v, own = F.col("value"), F.col("own")
    agg = points.groupBy("session", "selector").agg(
        F.sum(F.when(own, F.abs(v))).alias("own_abs"),
        F.sum(F.when(~own, F.abs(v))).alias("all_abs"),
        F.count(F.when(own, v)).alias("own_n"),
        F.count(F.when(~own, v)).alias("all_n"),
        F.max(F.when(own, v)).alias("own_max"),
        F.max(F.when(~own, v)).alias("all_max"),
        F.sum(F.when(own, v)).alias("own_sum"),
        F.sum(F.when(~own, v)).alias("all_sum"),
    )
    use_own = (F.col("own_abs") > 0) | (~F.coalesce(F.col("all_abs") > 0, F.lit(False)) & (F.col("own_n") > 0))
    return agg.withColumn("use_own", F.coalesce(use_own, F.lit(False)))


def picked_values(choice: DataFrame, selectors: list[Selector]) -> DataFrame:
    """One value per (session, selector): the selector's reducer over the chosen points."""
    red = {s.name: s.reducer for s in selectors}
    mx = F.when(F.col("use_own"), F.col("own_max")).otherwise(F.col("all_max"))
    sm = F.when(F.col("use_own"), F.col("own_sum")).otherwise(F.col("all_sum"))
    n = F.when(F.col("use_own"), F.col("own_n")).otherwise(F.col("all_n"))
    reducer = F.create_map(*[x for k, r in red.items() for x in (F.lit(k), F.lit(r))])[F.col("selector")]
    value = F.when(reducer == "max", mx).when(reducer == "sum", sm).otherwise(sm / n)
    return choice.select("session", "selector", value.alias("value"))


def chosen_points(points: DataFrame, choice: DataFrame) -> DataFrame:
    """The points on the chosen side of every (session, selector)."""
    keep = choice.select("session", "selector", "use_own")
    return points.join(keep, ["session", "selector"], "inner").where(F.col("own") == F.col("use_own"))


def wide_values(spark_sessions: DataFrame, picked: DataFrame, names: list[str]) -> DataFrame:
    """One row per session with one column per selector (null where nothing matched)."""
    wide = picked.groupBy("session").agg(
        *[F.max(F.when(F.col("selector") == n, F.col("value"))).alias(n) for n in names]
    )
    return spark_sessions.join(wide, "session", "left")


def executor_usage(points: DataFrame, choice: DataFrame, period: int = 60) -> DataFrame:
    """Per session: time-weighted executors, executor-hours, active hours, worker-hours."""
    chosen = chosen_points(points.where(F.col("selector") == EXECUTORS_AVERAGE.name), choice)
    per_ts = chosen.groupBy("session", "ts").agg(F.avg("value").alias("v"))
    agg = per_ts.groupBy("session").agg(
        F.avg("v").alias("avg_executors"),
        (F.sum("v") * period / 3600.0).alias("executor_hours"),
        (F.count(F.lit(1)) * period / 3600.0).alias("active_hours"),
    )
    return agg.withColumn("worker_hours", F.col("executor_hours") + F.col("active_hours"))


def capacity_gap(chosen: DataFrame, allocated: str, needed: str, period: int = 60) -> DataFrame:
    """Per session: executor-hours held, held but not needed, and needed but not held.

    ``chosen`` has the points of both selectors.  Only times with both values count.
    """
    a, n = F.col("allocated"), F.col("needed")
    of = {name: F.avg(F.when(F.col("selector") == selector, F.col("value"))).alias(name) for name, selector in (("allocated", allocated), ("needed", needed))}
    both = chosen.groupBy("session", "ts").agg(*of.values()).where(a.isNotNull() & n.isNotNull())
    hours = F.lit(period / 3600.0)
    sums = both.groupBy("session").agg(
        F.count(F.lit(1)).alias("minutes"),
        (F.sum(a) * hours).alias("allocated_hours"),
        (F.sum(F.greatest(a - n, F.lit(0.0))) * hours).alias("idle_hours"),
        (F.sum(F.greatest(n - a, F.lit(0.0))) * hours).alias("short_hours"),
    )
    return sums.withColumn("idle_share", F.when(F.col("allocated_hours") != 0, F.col("idle_hours") / F.col("allocated_hours")))


def verdict(allocated: Column, needed: Column) -> Column:
    return (
        F.when(allocated.isNull() | needed.isNull(), F.lit(None))
        .when(allocated > needed, "over")
        .when(allocated < needed, "under")
        .otherwise("right-sized")
    )


def error_categories(scoped: DataFrame) -> DataFrame:
    """Per session: 'CAT=n, ...' of positive error totals by metric name, or 'none'."""
    err = scoped.where((F.col("stat") == "Sum") & F.col("metric").contains("glue.error."))
    totals = err.groupBy("session", "metric").agg(F.sum("value").alias("total"))
    item = F.when(
        F.col("total") > 0,
        F.struct(
            F.col("metric"),
            F.concat(F.substring_index(F.col("metric"), ".", -1), F.lit("="), F.round("total").cast("bigint").cast("string")).alias("t"),
        ),
    )
    per = totals.groupBy("session").agg(F.sort_array(F.collect_list(item)).alias("items"))
    text = F.array_join(F.transform("items", lambda x: x["t"]), ", ")
    return per.select("session", F.when(F.size("items") > 0, text).otherwise(F.lit("none")).alias("errors"))


def panels(points: DataFrame, choice: DataFrame, observability: DataFrame) -> DataFrame:
    """Dashboard series: mean of chosen points per (session, trace, ts), unit-scaled."""
    scale = F.create_map(*[x for s, k in PANEL_TRACES for x in (F.lit(s.name), F.lit(k))])
    chosen = chosen_points(points, choice)
    per_ts = chosen.groupBy("session", F.col("selector").alias("trace"), "ts").agg(F.avg("value").alias("v"))
    per_ts = per_ts.join(observability, "session", "left")
    shown = ~F.col("trace").isin(*OBSERVABILITY_TRACES) | F.coalesce(F.col("has_obs"), F.lit(False))
    return per_ts.where(shown).select("session", "trace", "ts", (F.col("v") * scale[F.col("trace")]).alias("value"))


def observability_flags(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy("session").agg(F.bool_or(F.col("namespace") == OBSERVABILITY).alias("has_obs"))
