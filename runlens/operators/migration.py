"""Migration of a nested epoch-millis field to a timestamp, as DataFrame transformations.

"Old" is the bigint ``headers.processedAt``; "shadow" is the timestamp
``headers.processedAt_ts`` that is filled alongside it and finally takes its name.
Struct and field names are parameters.  Every check over a table is one aggregate
over the union of the table and its backup (tagged by side), so both are scanned
once and no cross join of one-row results is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.sources.tables import MIGRATION_CONTROL, TABLES_TO_MIGRATE

CONTROL_TABLES = ("migration_control", "tables_to_migrate")
DEC = T.DecimalType(38, 0)


@dataclass(frozen=True)
class Fields:
    struct: str = "headers"
    old: str = "processedAt"
    shadow: str = "processedAt_ts"

    @property
    def old_path(self) -> str:
        return f"{self.struct}.{self.old}"

    @property
    def shadow_path(self) -> str:
        return f"{self.struct}.{self.shadow}"

    def old_col(self) -> Column:
        return F.col(self.struct)[self.old]

    def shadow_col(self) -> Column:
        return F.col(self.struct)[self.shadow]


DEFAULT = Fields()


# ---------------------------------------------------------------- schema state

def schema_audit(catalog_fields: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Per (db, table): type of the struct, which fields exist, migration state, still to migrate."""
    p, t = F.col("field_path"), F.col("data_type")
    agg = catalog_fields.groupBy("db_name", "table_name").agg(
        F.max(F.when(p == f.struct, t)).alias("htype"),
        F.bool_or((p == f.old_path) & (t == "bigint")).alias("has_bigint"),
        F.bool_or((p == f.shadow_path) & (t == "timestamp")).alias("has_ts_col"),
        F.bool_or((p == f.old_path) & (t == "timestamp")).alias("has_final"),
    )
    b, s, fin = F.col("has_bigint"), F.col("has_ts_col"), F.col("has_final")
    state = (
        F.when(b & ~s, "old_only").when(b & s, "old_and_shadow")
        .when(s & ~b & ~fin, "shadow_only").when(fin & ~s, "final_only").when(fin & s, "final_and_shadow")
        .otherwise("none")
    )
    needs = (b | s) & ~F.col("table_name").isin(*CONTROL_TABLES)
    return agg.select("db_name", "table_name", "htype", "has_bigint", "has_ts_col", "has_final",
                      state.alias("state"), needs.alias("needs_migration"))


def live_fields(spark: SparkSession, tables: dict[str, T.StructType], db_name: str) -> DataFrame:
    """(db, table, field_path, data_type) rows of live table schemas, nested struct fields included."""
    rows = []
    for name, schema in tables.items():
        for field in schema.fields:
            rows.append((db_name, name, field.name, field.dataType.simpleString().split("<")[0]))
            if isinstance(field.dataType, T.StructType):
                for sub in field.dataType.fields:
                    rows.append((db_name, name, f"{field.name}.{sub.name}", sub.dataType.simpleString().split("<")[0]))
    return spark.createDataFrame(rows, "db_name string, table_name string, field_path string, data_type string")


def parse_table_list(tables) -> list[str] | None:
    """'all' (any case) gives None; a comma string or a list gives trimmed, distinct, non-blank names."""
    if isinstance(tables, str):
        if tables.strip().lower() == "all":
            return None
        items = tables.split(",")
    else:
        items = list(tables)
    out: list[str] = []
    for item in items:
        name = (item or "").strip()
        if name and name not in out:
            out.append(name)
    return out


def resolve_targets(spark: SparkSession, control: DataFrame, tables) -> DataFrame:
    """The tables a phase works on, each with its control status (null if unregistered)."""
    names = parse_table_list(tables)
    status = control.select("table_name", "status")
    if names is None:
        return status
    wanted = spark.createDataFrame([(n,) for n in names], "table_name string")
    return wanted.join(status, "table_name", "left")


# ---------------------------------------------------------------- row transforms

def add_shadow(df: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Append a null timestamp shadow inside the struct; a table that has it is unchanged."""
    struct_type = df.schema[f.struct].dataType
    if f.shadow in struct_type.fieldNames():
        return df
    return df.withColumn(f.struct, F.col(f.struct).withField(f.shadow, F.lit(None).cast("timestamp")))


def stale(f: Fields = DEFAULT) -> Column:
    """Old value set and shadow missing or not equal to it in epoch millis."""
    old, shadow = f.old_col(), f.shadow_col()
    return old.isNotNull() & (shadow.isNull() | (F.unix_millis(shadow) != old))


def backfill(df: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Set the shadow from the old millis where it is stale; other rows keep their shadow."""
    new = F.when(stale(f), F.timestamp_millis(f.old_col())).otherwise(f.shadow_col())
    return df.withColumn(f.struct, F.col(f.struct).withField(f.shadow, new))


def count_stale(df: DataFrame, f: Fields = DEFAULT) -> int:
    return df.agg(F.count_if(F.coalesce(stale(f), F.lit(False)))).first()[0]


def oneshot_fill(df: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Set the shadow on every row from the old millis (null where old is null)."""
    return df.withColumn(f.struct, F.col(f.struct).withField(f.shadow, F.timestamp_millis(f.old_col())))


def swap_fields(df: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Drop the old field and give the shadow its name, at the end of the struct."""
    h = F.col(f.struct)
    swapped = h.dropFields(f.old).withField(f.old, h[f.shadow]).dropFields(f.shadow)
    return df.withColumn(f.struct, F.when(h.isNotNull(), swapped))


def drop_shadow(df: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Remove the shadow field (lossless while the old field survives)."""
    if f.shadow not in df.schema[f.struct].dataType.fieldNames():
        return df
    h = F.col(f.struct)
    return df.withColumn(f.struct, F.when(h.isNotNull(), h.dropFields(f.shadow)))


def watermark_delta(source: DataFrame, backup: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Source rows whose old value is above the backup's maximum (all non-null ones if it has none).

    The maximum is one scalar, brought to the Spark driver so the filter is a literal
    comparison that Parquet can use to skip row groups.
    """
    m = backup.agg(F.max(f.old_col())).first()[0]
    keep = f.old_col().isNotNull() if m is None else (f.old_col() > F.lit(m))
    return source.where(keep)


def null_counts(source: DataFrame, backup: DataFrame, f: Fields = DEFAULT) -> tuple[int, int]:
    both = _tagged(source, backup, f)
    r = both.agg(
        F.count_if(F.col("src") & F.col("old").isNull()).alias("s"),
        F.count_if(~F.col("src") & F.col("old").isNull()).alias("b"),
    ).first()
    return int(r["s"]), int(r["b"])


def refreshed_backup(source: DataFrame, backup: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """The backup with its null-valued rows replaced by the source's null-valued rows."""
    return backup.where(f.old_col().isNotNull()).unionByName(source.where(f.old_col().isNull()))


# ---------------------------------------------------------------- verification

def _tagged(source: DataFrame, backup: DataFrame, f: Fields) -> DataFrame:
    shadow = f.shadow_col() if f.shadow in source.schema[f.struct].dataType.fieldNames() else F.lit(None)
    src = source.select(F.lit(True).alias("src"), f.old_col().alias("old"),
                        F.unix_millis(shadow.cast("timestamp")).alias("ts_ms"))
    bkp = backup.select(F.lit(False).alias("src"), f.old_col().alias("old"), F.lit(None).cast("bigint").alias("ts_ms"))
    return src.unionByName(bkp)


def verify_counters(source: DataFrame, backup: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """The twelve counters of a table against its backup, in one aggregate; empty sums are 0."""
    t = _tagged(source, backup, f)
    s, old, ts = F.col("src"), F.col("old"), F.col("ts_ms")
    zero = F.lit(0).cast(DEC)
    return t.agg(
        F.count_if(s & old.isNotNull() & ts.isNotNull() & (old != ts)).alias("corrupt"),
        F.count_if(s & old.isNotNull() & ts.isNull()).alias("unconverted"),
        F.count_if(s & ts.isNotNull()).alias("ts_cnt"),
        F.coalesce(F.sum(F.when(s, ts.cast(DEC))), zero).alias("ts_sum"),
        F.count_if(s & old.isNotNull()).alias("src_bigint_cnt"),
        F.coalesce(F.sum(F.when(s, old.cast(DEC))), zero).alias("src_bigint_sum"),
        F.count_if(s & old.isNull()).alias("src_null"),
        F.count_if(s).alias("src_total"),
        F.count_if(~s & old.isNotNull()).alias("bkp_bigint_cnt"),
        F.coalesce(F.sum(F.when(~s, old.cast(DEC))), zero).alias("bkp_bigint_sum"),
        F.count_if(~s & old.isNull()).alias("bkp_null"),
        F.count_if(~s).alias("bkp_total"),
    )


def row_counts(source: DataFrame, backup: DataFrame) -> DataFrame:
    """Row counts of both sides with the prepare rule (backup <= source) and restore rule (equal)."""
    t = source.select(F.lit(True).alias("src")).unionByName(backup.select(F.lit(False).alias("src")))
    c = t.agg(F.count_if("src").alias("source_count"), F.count_if(~F.col("src")).alias("backup_count"))
    return c.select("source_count", "backup_count",
                    (F.col("backup_count") <= F.col("source_count")).alias("prepare_ok"),
                    (F.col("backup_count") == F.col("source_count")).alias("restore_ok"))


def _matches_backup() -> Column:
    c = F.col
    return ((c("src_bigint_cnt") == c("bkp_bigint_cnt")) & (c("src_bigint_sum") == c("bkp_bigint_sum"))
            & (c("src_null") == c("bkp_null")) & (c("src_total") == c("bkp_total")))


def convert_verdict(counters: DataFrame, table_name: str, delta_rows: int = 0) -> DataFrame:
    """New control status and counts from the verification counters."""
    c = F.col
    converted = (c("unconverted") == 0) & _matches_backup()
    status = F.when(c("corrupt") > 0, "failed").when(converted, "converted").otherwise("converting")
    reason = F.when(c("corrupt") > 0, F.format_string("%d corrupt row(s) (timestamp does not round-trip)",
                                                       c("corrupt"))) \
        .when(converted, F.lit(None)) \
        .otherwise(F.concat_ws("; ",
                               F.when(c("unconverted") > 0, F.format_string("%d unconverted row(s)", c("unconverted"))),
                               F.when(~_matches_backup(), F.lit("counts differ from backup")),
                               ))
    return counters.select(
        F.lit(table_name).alias("table_name"), status.alias("status"),
        c("src_total").alias("source_count"), c("bkp_total").alias("backup_count"),
        c("ts_cnt").alias("converted_count"), c("unconverted").alias("pending_count"),
        F.lit(delta_rows).cast("bigint").alias("last_delta_rows"),
        F.when(reason != "", reason).alias("last_error"),
    )


def preflight(counters: DataFrame) -> DataFrame:
    """Reasons to keep the old field, in order; ok when there are none."""
    c = F.col
    reasons = F.concat_ws(
        "; ",
        F.when(c("corrupt") > 0, F.format_string("%d corrupt row(s) (timestamp does not round-trip)", c("corrupt"))),
        F.when(c("unconverted") > 0, F.format_string("%d unconverted row(s)", c("unconverted"))),
        F.when((c("src_bigint_cnt") != c("bkp_bigint_cnt")) | (c("src_bigint_sum") != c("bkp_bigint_sum")),
               F.lit("bigint count/sum mismatch vs backup")),
        F.when((c("src_null") != c("bkp_null")) | (c("src_total") != c("bkp_total")),
               F.format_string("NULL/total count mismatch vs backup (src null=%d/total=%d, bkp null=%d/total=%d)",
                               c("src_null"), c("src_total"), c("bkp_null"), c("bkp_total"))),
    )
    ok = reasons == ""
    return counters.select(ok.alias("ok"),
                           F.when(~ok, F.concat(F.lit("finalize pre-flight failed: "), reasons)).alias("problems"))


def oneshot_verify(source: DataFrame, backup: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """Round-trip mismatches of the table and its new timestamps against the backup's bigints."""
    t = _tagged(source, backup, f)
    s, old, ts = F.col("src"), F.col("old"), F.col("ts_ms")
    r = t.agg(
        F.count_if(s & ~ts.eqNullSafe(old)).alias("fwd_mismatch"),
        F.count_if(s & ts.isNotNull()).alias("ts_cnt"),
        F.sum(F.when(s, ts.cast(DEC))).alias("ts_sum"),
        F.count_if(~s & old.isNotNull()).alias("old_cnt"),
        F.sum(F.when(~s, old.cast(DEC))).alias("old_sum"),
    )
    ok = (F.col("fwd_mismatch") == 0) & (F.col("ts_cnt") == F.col("old_cnt")) & F.col("ts_sum").eqNullSafe(
        F.col("old_sum"))
    return r.withColumn("ok", ok)


# ---------------------------------------------------------------- control tables

CONTROL_COLUMNS = MIGRATION_CONTROL.fieldNames()


def control_upsert(spark: SparkSession, control: DataFrame, table_name: str, assignments: dict,
                   now=None) -> DataFrame:
    """Assign the given columns of one control row (null clears), or insert it; stamp updated_at."""
    unknown = set(assignments) - set(CONTROL_COLUMNS)
    if unknown:
        raise ValueError(f"not control columns: {sorted(unknown)}")
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    hit = F.col("table_name") == table_name
    types = {fld.name: fld.dataType for fld in MIGRATION_CONTROL.fields}
    cols = []
    for name in CONTROL_COLUMNS:
        if name == "updated_at":
            cols.append(F.when(hit, stamp).otherwise(F.col(name)).alias(name))
        elif name in assignments and name != "table_name":
            cols.append(F.when(hit, F.lit(assignments[name]).cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    updated = control.select(*cols)
    new = spark.createDataFrame([(table_name,)], "table_name string").select(
        *[F.lit(table_name).alias(n) if n == "table_name"
          else (stamp.alias(n) if n == "updated_at"
                else F.lit(assignments.get(n)).cast(types[n]).alias(n)) for n in CONTROL_COLUMNS])
    missing = new.join(control.select("table_name"), "table_name", "left_anti")
    return updated.unionByName(missing)


def report(control: DataFrame) -> DataFrame:
    """Control rows with counts as text ('-' for null) and the number of tables per status."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("-"))

    per_status = F.count(F.lit(1)).over(Window.partitionBy("status"))
    return control.select(
        "table_name", "status", text("source_count").alias("src_cnt"), text("backup_count").alias("bkp_cnt"),
        text("converted_count").alias("converted"), text("pending_count").alias("pending"), "updated_at",
        F.coalesce("last_error", F.lit("")).alias("last_error"), per_status.alias("status_tables"),
    )


def oneshot_worklist(catalog_fields: DataFrame, worklist: DataFrame, f: Fields = DEFAULT) -> DataFrame:
    """The worklist with unseen candidates added as pending, and which tables are still to do."""
    cands = catalog_fields.where((F.col("field_path") == f.old_path) & (F.col("data_type") == "bigint")
                                 & ~F.col("table_name").isin(*CONTROL_TABLES)).select("table_name").distinct()
    new = cands.join(worklist.select("table_name"), "table_name", "left_anti").select(
        "table_name", F.lit("pending").alias("status"), F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"), F.lit(None).cast("bigint").alias("record_count"))
    full = worklist.select(*TABLES_TO_MIGRATE.fieldNames()).unionByName(new)
    flagged = full.join(cands.withColumn("cand", F.lit(True)), "table_name", "left")
    todo = F.coalesce(F.col("cand"), F.lit(False)) & ~F.col("status").eqNullSafe("done")
    return flagged.select(*TABLES_TO_MIGRATE.fieldNames(), todo.alias("todo"))


def phase_plan(audit: DataFrame, control: DataFrame) -> DataFrame:
    """Action of each phase for each table, given its live schema state and control status."""
    per_table = audit.groupBy("table_name").agg(
        F.min_by(F.struct("state", "needs_migration"),
                 F.struct(F.col("db_name").endswith("_backup"), F.col("db_name"))).alias("a"))
    st = per_table.select("table_name", F.col("a.state").alias("state"), F.col("a.needs_migration").alias("needs"))
    ctl = control.select("table_name", "status", F.lit(True).alias("registered"))
    prepare = st.where("needs").join(ctl, "table_name", "left").withColumn("phase", F.lit("prepare"))
    others = ctl.join(st, "table_name", "left").withColumn(
        "phase", F.explode(F.array(F.lit("convert"), F.lit("finalize"), F.lit("rollback"))))
    rows = prepare.unionByName(others, allowMissingColumns=True).withColumn(
        "state", F.coalesce("state", F.lit("none")))
    s, status, reg, ph = F.col("state"), F.col("status"), F.coalesce(F.col("registered"), F.lit(False)), F.col("phase")
    prep = (F.when(status.isin("prepared", "converting", "converted"), "skip")
            .when(s == "old_only", "add_shadow_backup").when(s == "old_and_shadow", "backup")
            .when(s.isin("shadow_only", "final_and_shadow", "none"), "refuse").otherwise("skip"))
    conv = (F.when(~reg, "refuse").when(status == "finalized", "skip").when(s == "old_only", "refuse")
            .when(s == "old_and_shadow", "convert").otherwise("skip"))
    fin = (F.when(s == "final_and_shadow", "refuse")
           .when((s == "old_and_shadow") & (status == "converted"), "preflight_swap")
           .when(s == "old_and_shadow", "skip").when(s == "shadow_only", "rename")
           .when(s == "final_only", "mark_finalized").otherwise("skip"))
    rb = (F.when(~reg, "skip").when(s == "old_and_shadow", "drop_shadow").when(s == "old_only", "mark_rolled_back")
          .otherwise("restore"))
    action = F.when(ph == "prepare", prep).when(ph == "convert", conv).when(ph == "finalize", fin).otherwise(rb)
    return rows.select("phase", "table_name", "state", "status", action.alias("action"))
