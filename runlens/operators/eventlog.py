"""Spark event-log analytics: applications, SQL executions, plans, stages, executors.

Each result is one or two grouped aggregates over the parsed event table; "first"
and "last" are ``min_by``/``max_by`` over (file index, line number), so nothing is
sorted and per-application aggregation is partial before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.sources import eventlog as src

E = "e"


def ev(field: str) -> Column:
    return F.col(E)[field]


def is_(name: str) -> Column:
    return ev("Event") == name


def millis_ts(c: Column) -> Column:
    return F.timestamp_millis(c)


def applications(events: DataFrame) -> DataFrame:
    """One row per application, unfinished ones included."""
    o = src.order()
    start = F.struct(ev("App Name").alias("name"), ev("User").alias("user"), ev("Timestamp").alias("ts"))
    main = events.where("is_event").groupBy("app_id").agg(
        F.min_by(start, F.when(is_(src.APP_START), o)).alias("start"),
        F.min_by(ev("Timestamp"), F.when(is_(src.APP_END), o)).alias("end_ms"),
        F.min_by(ev("Spark Version"), F.when(is_(src.LOG_START), o)).alias("spark_version"),
        F.count_if(is_(src.JOB_END) & ~F.coalesce(ev("Job Result")["Result"] == "JobSucceeded", F.lit(False)))
        .alias("failed_jobs"),
        F.count_if(is_(src.TASK_END)).alias("tasks"),
        F.count_if(is_(src.TASK_END) & ~ev("Task End Reason")["Reason"].eqNullSafe("Success")).alias("failed_tasks"),
    )
    # distinct counts come from the few job and executor events, so the task events are not expanded
    jobs = src.of_kind(events, src.JOB_START).groupBy("app_id").agg(F.count_distinct(ev("Job ID")).alias("jobs"))
    execs = src.of_kind(events, src.EXECUTOR_ADDED).groupBy("app_id").agg(
        F.count_distinct(ev("Executor ID")).alias("executors"))
    zero = F.lit(0).cast("bigint")
    agg = main.join(jobs, "app_id", "left").join(execs, "app_id", "left") \
        .withColumn("jobs", F.coalesce("jobs", zero)).withColumn("executors", F.coalesce("executors", zero))
    end = millis_ts(F.col("end_ms"))
    return agg.select(
        "app_id",
        F.col("start.name").alias("app_name"),
        F.col("start.user").alias("user"),
        "spark_version",
        millis_ts(F.col("start.ts")).alias("start_time"),
        end.alias("end_time"),
        F.col("end_ms").isNotNull().alias("finished"),
        ((F.col("end_ms") - F.col("start.ts")) / 1000.0).alias("duration_s"),
        "jobs", "failed_jobs", "tasks", "failed_tasks", "executors",
    )


def node_id_of(description: Column) -> Column:
    """``node_id`` of the JSON object in a leading /* ... */ comment, else null."""
    comment = F.regexp_extract(description, r"(?s)^\s*/\*(.*?)\*/", 1)
    return F.get_json_object(F.nullif(comment, F.lit("")), "$.node_id")


def sql_executions(events: DataFrame, tag: str | None = None) -> DataFrame:
    """SQL executions with start, end, duration and error; optionally only those whose text has ``tag``."""
    o = src.order()
    starts = src.of_kind(events, src.SQL_START).groupBy("app_id", ev("executionId").alias("execution_id")).agg(
        F.min_by(F.struct(ev("description").alias("description"), ev("time").alias("t")), o).alias("s"))
    ends = src.of_kind(events, src.SQL_END).groupBy("app_id", ev("executionId").alias("execution_id")).agg(
        F.min_by(F.struct(ev("time").alias("t"), ev("errorMessage").alias("err")), o).alias("x"))
    j = starts.join(ends, ["app_id", "execution_id"], "left")
    out = j.select(
        "app_id", "execution_id",
        node_id_of(F.col("s.description")).alias("node_id"),
        F.col("s.description").alias("description"),
        millis_ts(F.col("s.t")).alias("start_time"),
        millis_ts(F.col("x.t")).alias("end_time"),
        ((F.col("x.t") - F.col("s.t")) / 1000.0).alias("duration_s"),
        F.col("x").isNotNull().alias("finished"),
        F.col("x.err").alias("error_message"),
    )
    if tag is not None:
        out = out.where(F.coalesce(F.col("description").contains(tag), F.lit(False))
                        | F.coalesce(F.col("node_id").contains(tag), F.lit(False)))
    return out


def app_names(events: DataFrame) -> DataFrame:
    """app_id and app_name of every application that logged its start."""
    name = F.min_by(ev("App Name"), src.order()).alias("app_name")
    return src.of_kind(events, src.APP_START).groupBy("app_id").agg(name)


def execution_stages(events: DataFrame, executions: DataFrame) -> DataFrame:
    """Distinct (app_id, execution_id, stage_id) of the stages that the executions' jobs list."""
    jobs = src.of_kind(events, src.JOB_START).select(
        "app_id", ev("Properties")["spark.sql.execution.id"].alias("text"), F.explode(ev("Stage IDs")).alias("stage_id"))
    named = executions.select("app_id", "execution_id", F.col("execution_id").cast("string").alias("text"))
    return jobs.join(named, ["app_id", "text"]).select("app_id", "execution_id", "stage_id").distinct()


def stage_times(events: DataFrame) -> DataFrame:
    """Completed stage attempts with both times: app_id, stage_id, attempt, name and ms."""
    si = ev("Stage Info")
    return src.of_kind(events, src.STAGE_COMPLETED).select(
        "app_id", si["Stage ID"].alias("stage_id"), si["Stage Attempt ID"].alias("attempt"), si["Stage Name"].alias("name"),
        (si["Completion Time"] - si["Submission Time"]).alias("ms"),
    ).where("ms is not null")


def slowest_stages(events: DataFrame, executions: DataFrame) -> DataFrame:
    """Per execution with completed stages: the longest one's stage_id, the smallest if tied, and its ms."""
    timed = execution_stages(events, executions).join(stage_times(events), ["app_id", "stage_id"])
    return timed.groupBy("app_id", "execution_id").agg(
        F.max(F.struct("ms", (-F.col("stage_id")).alias("stage"))).alias("s")
    ).select("app_id", "execution_id", (-F.col("s.stage")).alias("stage_id"), F.col("s.ms").alias("ms"))


def sql_bottlenecks(events: DataFrame) -> DataFrame:
    """Per SQL execution: its slowest stage attempt, that one's skew, spill and slowest task, and joins and exchanges.

    Each step keeps the largest of its group before the next one looks further: stages of an execution
    first, then tasks, and only those of the chosen attempts.  Executions without stages stay.
    """
    key, attempt = ["app_id", "execution_id"], ["app_id", "stage_id", "attempt"]
    execs = sql_executions(events).select(*key, "node_id", "duration_s")
    timed = execution_stages(events, execs).join(stage_times(events), ["app_id", "stage_id"])
    slowest = F.max(F.struct("ms", (-F.col("stage_id")).alias("stage"), (-F.col("attempt")).alias("attempt"), "name")).alias("s")
    stages = timed.groupBy(*key).agg(F.count(F.lit(1)).alias("stage_attempts"), F.sum("ms").alias("all_ms"), slowest).select(
        *key, "stage_attempts", (-F.col("s.stage")).alias("stage_id"), (-F.col("s.attempt")).alias("attempt"),
        F.col("s.name").alias("stage_name"), (F.col("s.ms") / 1000.0).alias("stage_s"),
        F.when(F.col("all_ms") != 0, F.col("s.ms") / F.col("all_ms")).alias("stage_share"),
    )
    ok_run = F.when(F.col("ok"), F.col("run_ms"))
    tasks = _task_cols(events).join(stages.select(*attempt).distinct(), attempt, "left_semi").groupBy(*attempt).agg(
        F.max(ok_run).alias("longest"), F.percentile(ok_run, 0.5).alias("median"), F.sum("disk_spill").alias("spilled"),
        F.max(F.when(F.col("ok"), F.struct("run_ms", (-F.col("task_id")).alias("task"), "executor_id"))).alias("t"),
    )
    count = [F.sum(F.when(F.col("category") == c, F.col("nodes")).otherwise(0)).alias(n) for n, c in (("joins", "join"), ("exchanges", "exchange"))]
    operators = plan_operators(events).groupBy(*key).agg(*count)
    found = execs.join(stages.join(tasks, attempt, "left"), key, "left").join(operators, key, "left")
    return found.na.fill(0, ["stage_attempts", "joins", "exchanges"]).select(
        *key, "node_id", "duration_s", "stage_attempts", "stage_id", "attempt", "stage_name", "stage_s", "stage_share",
        F.when(F.col("median") > 0, F.col("longest") / F.col("median")).alias("skew"),
        F.when(F.col("stage_id").isNotNull(), F.coalesce("spilled", F.lit(0))).alias("disk_spilled"),
        (-F.col("t.task")).alias("slow_task_id"), F.col("t.executor_id").alias("slow_task_executor"), "joins", "exchanges",
    )


PLAN_HEADER = "== Physical Plan =="


def plan_operators(events: DataFrame) -> DataFrame:
    """Operator counts of each execution's last logged physical plan, with a category."""
    o = src.order()
    last = src.of_kind(events, src.SQL_START, src.SQL_ADAPTIVE).groupBy(
        "app_id", ev("executionId").alias("execution_id")
    ).agg(F.max_by(ev("physicalPlanDescription"), o).alias("plan"))
    lines = F.split(F.col("plan"), "\n")
    head = F.array_position(F.transform(lines, lambda x: x.startswith(PLAN_HEADER)), True)
    after = F.slice(lines, head + 1, F.greatest(F.size(lines) - head, F.lit(0)))
    stop = F.array_position(F.transform("after", lambda x: x.startswith("==")), True)
    body = F.when(F.col("stop") > 0, F.slice("after", 1, F.col("stop") - 1)).otherwise(F.col("after"))
    ops = (
        last.where(F.col("plan").isNotNull())
        .withColumn("head", head)
        .where(F.col("head") > 0)
        .withColumn("after", after)
        .withColumn("stop", stop)
        .select("app_id", "execution_id", F.explode(body).alias("line"))
        .where(F.trim("line") != "")
        .withColumn("operator", F.regexp_extract(
            F.regexp_replace("line", r"^(?: |\+-|:-|:|\|)*", ""), r"^(\S+)", 1))
        .where(F.col("operator") != "")
    )
    category = (
        F.when(F.col("operator").startswith("Scan") | F.col("operator").startswith("FileScan"), "scan")
        .when(F.col("operator").contains("Join"), "join")
        .when(F.col("operator").contains("Exchange"), "exchange")
        .otherwise("other")
    )
    return ops.groupBy("app_id", "execution_id", "operator").agg(F.count(F.lit(1)).alias("nodes")).select(
        "app_id", "execution_id", "operator", category.alias("category"), "nodes")


def _task_cols(events: DataFrame) -> DataFrame:
    m = ev("Task Metrics")
    z = F.lit(0).cast("bigint")
    return src.of_kind(events, src.TASK_END).select(
        "app_id",
        ev("Stage ID").alias("stage_id"),
        ev("Stage Attempt ID").alias("attempt"),
        ev("Task Info")["Task ID"].alias("task_id"),
        ev("Task Info")["Executor ID"].alias("executor_id"),
        ev("Task End Reason")["Reason"].eqNullSafe("Success").alias("ok"),
        m["Executor Run Time"].alias("run_ms"),
        m["JVM GC Time"].alias("gc_ms"),
        (F.coalesce(m["Shuffle Read Metrics"]["Remote Bytes Read"], z)
         + F.coalesce(m["Shuffle Read Metrics"]["Local Bytes Read"], z)).alias("shuffle_read"),
        F.coalesce(m["Shuffle Write Metrics"]["Shuffle Bytes Written"], z).alias("shuffle_write"),
        F.coalesce(m["Memory Bytes Spilled"], z).alias("mem_spill"),
        F.coalesce(m["Disk Bytes Spilled"], z).alias("disk_spill"),
    )


def stage_skew(events: DataFrame) -> DataFrame:
    """Per stage attempt: duration, longest against median successful task, shuffle and spill."""
    tasks = _task_cols(events)
    ok_run = F.when(F.col("ok"), F.col("run_ms"))
    t = tasks.groupBy("app_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(~F.col("ok")).alias("failed_tasks"),
        F.max(ok_run).alias("max_task_ms"),
        F.percentile(ok_run, 0.5).alias("median_task_ms"),
        F.sum("shuffle_read").alias("shuffle_read_bytes"),
        F.sum("shuffle_write").alias("shuffle_write_bytes"),
        F.sum("mem_spill").alias("memory_spilled"),
        F.sum("disk_spill").alias("disk_spilled"),
    )
    si = ev("Stage Info")
    o = src.order()
    stages = src.of_kind(events, src.STAGE_COMPLETED).groupBy(
        "app_id", si["Stage ID"].alias("stage_id"), si["Stage Attempt ID"].alias("attempt")
    ).agg(F.max_by(F.struct(si["Stage Name"].alias("name"), si["Number of Tasks"].alias("num_tasks"),
                            ((si["Completion Time"] - si["Submission Time"]) / 1000.0).alias("duration_s")), o)
          .alias("st"))
    j = t.join(stages, ["app_id", "stage_id", "attempt"], "full")
    z = F.lit(0).cast("bigint")
    skew = F.when(F.col("median_task_ms") > 0, F.col("max_task_ms") / F.col("median_task_ms"))
    return j.select(
        "app_id", "stage_id", "attempt",
        F.col("st.name").alias("name"), F.col("st.num_tasks").alias("num_tasks"),
        F.col("st.duration_s").alias("duration_s"),
        F.coalesce("tasks", z).alias("tasks"), F.coalesce("failed_tasks", z).alias("failed_tasks"),
        "max_task_ms", "median_task_ms", skew.alias("skew"),
        F.coalesce("shuffle_read_bytes", z).alias("shuffle_read_bytes"),
        F.coalesce("shuffle_write_bytes", z).alias("shuffle_write_bytes"),
        F.coalesce("memory_spilled", z).alias("memory_spilled"),
        F.coalesce("disk_spilled", z).alias("disk_spilled"),
    )


def stage_task_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of successful task run time per stage attempt (exact max)."""
    tasks = _task_cols(events).where(F.col("ok") & F.col("run_ms").isNotNull())
    q = F.percentile_approx("run_ms", [0.5, 0.9, 0.99], accuracy)
    agg = tasks.groupBy("app_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).alias("tasks"), q.alias("q"), F.max("run_ms").alias("max_ms"))
    return agg.select("app_id", "stage_id", "attempt", "tasks", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_ms")


def executors(events: DataFrame) -> DataFrame:
    """Per executor: tasks, run and GC time, shuffle bytes, and shares of the application."""
    o = src.order()
    added = src.of_kind(events, src.EXECUTOR_ADDED).groupBy("app_id", ev("Executor ID").alias("executor_id")).agg(
        F.max_by(F.struct(ev("Executor Info")["Host"].alias("host"),
                          ev("Executor Info")["Total Cores"].alias("cores")), o).alias("info"))
    tasks = _task_cols(events).groupBy("app_id", "executor_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(~F.col("ok")).alias("failed_tasks"),
        F.coalesce(F.sum("run_ms"), F.lit(0)).alias("run_ms"),
        F.coalesce(F.sum("gc_ms"), F.lit(0)).alias("gc_ms"),
        F.sum("shuffle_read").alias("shuffle_read_bytes"),
        F.sum("shuffle_write").alias("shuffle_write_bytes"),
    )
    z = F.lit(0).cast("bigint")
    j = added.join(tasks, ["app_id", "executor_id"], "full").where(F.col("executor_id").isNotNull())
    j = j.select(
        "app_id", "executor_id", F.col("info.host").alias("host"), F.col("info.cores").alias("cores"),
        *[F.coalesce(c, z).cast("bigint").alias(c) for c in
          ["tasks", "failed_tasks", "run_ms", "gc_ms", "shuffle_read_bytes", "shuffle_write_bytes"]],
    )
    app = Window.partitionBy("app_id")
    all_tasks, all_run = F.sum("tasks").over(app), F.sum("run_ms").over(app)
    return j.select(
        "app_id", "executor_id", "host", "cores", "tasks", "failed_tasks", "run_ms", "gc_ms",
        F.when(F.col("run_ms") != 0, F.col("gc_ms") / F.col("run_ms")).alias("gc_share"),
        "shuffle_read_bytes", "shuffle_write_bytes",
        F.when(all_tasks != 0, F.col("tasks") / all_tasks).alias("task_share"),
        F.when(all_run != 0, F.col("run_ms") / all_run).alias("run_share"),
    )


def model_sql_cost(events: DataFrame) -> DataFrame:
    """Per dbt model named in query comments: executions, jobs, tasks, run time, shuffle bytes.

    Tasks are first reduced to one row per stage, so the join to the model's stages
    moves per-stage totals instead of task events.
    """
    execs = sql_executions(events).where(F.col("node_id").isNotNull()).select("app_id", "execution_id", "node_id")
    jobs = src.of_kind(events, src.JOB_START).select(
        "app_id", ev("Job ID").alias("job_id"),
        ev("Properties")["spark.sql.execution.id"].alias("exec_text"),
        ev("Stage IDs").alias("stage_ids"),
    )
    job_exec = jobs.join(execs, (jobs["app_id"] == execs["app_id"])
                         & (jobs["exec_text"] == execs["execution_id"].cast("string")), "inner").select(
        jobs["app_id"], "node_id", "job_id", "stage_ids")
    model_stages = job_exec.select("app_id", "node_id", F.explode("stage_ids").alias("stage_id")).distinct()
    # one row per distinct task first, then per stage: two hash aggregates, no row expansion
    per_task = _task_cols(events).groupBy("app_id", "stage_id", "attempt", "task_id").agg(
        F.bool_or(~F.col("ok")).alias("failed"),
        F.sum("run_ms").alias("run_ms"),
        F.sum("shuffle_write").alias("shuffle_write"),
    )
    per_stage = per_task.groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        F.sum("run_ms").alias("run_ms"),
        F.sum("shuffle_write").alias("shuffle_write_bytes"),
    )
    cost = model_stages.join(per_stage, ["app_id", "stage_id"], "inner").groupBy("app_id", "node_id").agg(
        F.sum("tasks").alias("tasks"), F.sum("failed_tasks").alias("failed_tasks"),
        F.sum("run_ms").alias("run_ms"), F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"))
    counts = execs.groupBy("app_id", "node_id").agg(F.count(F.lit(1)).alias("executions"))
    njobs = job_exec.groupBy("app_id", "node_id").agg(F.count_distinct("job_id").alias("jobs"))
    z = F.lit(0).cast("bigint")
    return counts.join(njobs, ["app_id", "node_id"], "left").join(cost, ["app_id", "node_id"], "left").select(
        "app_id", "node_id", "executions",
        *[F.coalesce(c, z).cast("bigint").alias(c) for c in ["jobs", "tasks", "failed_tasks", "run_ms",
                                                             "shuffle_write_bytes"]],
    )


KIND_COUNTS = {
    "task_end": src.TASK_END,
    "stage_completed": src.STAGE_COMPLETED,
    "job_start": src.JOB_START,
    "sql_start": src.SQL_START,
}


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Per application: files, lines, events, bad lines and counts of the main event kinds."""
    files = parsed.select("app_id", "file_path").distinct().groupBy("app_id").agg(F.count(F.lit(1)).alias("files"))
    agg = parsed.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_event").alias("events"),
        *[F.count_if(F.col("is_event") & is_(name)).alias(k) for k, name in KIND_COUNTS.items()],
    )
    return agg.join(files, "app_id").select(
        "app_id", "files", "lines", "events", (F.col("lines") - F.col("events")).alias("bad_lines"),
        *KIND_COUNTS.keys())


def model_spill(events: DataFrame) -> DataFrame:
    """Per dbt model named in query comments: memory and disk spill of the stages its jobs ran."""
    execs = sql_executions(events).where(F.col("node_id").isNotNull()).select("app_id", "execution_id", "node_id")
    jobs = src.of_kind(events, src.JOB_START).select(
        "app_id", ev("Properties")["spark.sql.execution.id"].alias("exec_text"), ev("Stage IDs").alias("stage_ids"))
    stages = jobs.join(execs, (jobs["app_id"] == execs["app_id"])
                       & (jobs["exec_text"] == execs["execution_id"].cast("string")), "inner").select(
        jobs["app_id"], "node_id", F.explode("stage_ids").alias("stage_id")).distinct()
    per_stage = _task_cols(events).groupBy("app_id", "stage_id").agg(
        F.sum("mem_spill").alias("memory_spilled"), F.sum("disk_spill").alias("disk_spilled"),
        F.count_if(F.col("disk_spill") > 0).alias("spilling_tasks"))
    return stages.join(per_stage, ["app_id", "stage_id"], "inner").groupBy("app_id", "node_id").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum("memory_spilled").alias("memory_spilled"),
        F.sum("disk_spilled").alias("disk_spilled"),
        F.sum("spilling_tasks").alias("spilling_tasks"),
    )
