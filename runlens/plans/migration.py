"""Migration jobs: the four phases, the superseded one-shot pass, and their building blocks.

The phases work on catalog tables (``plans.warehouse.Warehouse``).  For each table
the Spark driver reads only metadata and one-row verdicts; every row-level step is a
DataFrame job.  State between runs lives in the control table and the live schema.

Writers must pause while a phase runs on their table: the swap of a rewritten
table is two renames, not an atomic commit.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.operators import migration as ops
from runlens.operators import reconcile
from runlens.operators.migration import DEFAULT, Fields
from runlens.plans.common import load, stage
from runlens.plans.warehouse import Warehouse
from runlens.sources.tables import MIGRATION_CONTROL, TABLES_TO_MIGRATE

LOG = logging.getLogger(__name__)
CONTROL = "migration_control"
WORKLIST = "tables_to_migrate"


class MigrationError(RuntimeError):
    """A phase stopped: a table is in a state the phase refuses, or a check failed."""


def _now() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------- phase runner

class Migration:
    """Runs the phases on the tables of one warehouse."""

    def __init__(self, wh: Warehouse, fields: Fields = DEFAULT, clock=_now):
        self.wh, self.f, self.clock = wh, fields, clock
        self.spark: SparkSession = wh.spark
        empty = self.spark.createDataFrame([], MIGRATION_CONTROL)
        self.wh.create(CONTROL, empty)

    # control table -------------------------------------------------------------
    def control(self) -> DataFrame:
        return self.wh.table(CONTROL)

    def status(self, table: str) -> str | None:
        row = self.control().where(F.col("table_name") == table).select("status").first()
        return None if row is None else row[0]

    def set(self, table: str, **assignments) -> None:
        new = ops.control_upsert(self.spark, self.control(), table, assignments, self.clock())
        self.wh.replace(CONTROL, new)

    # schema state ----------------------------------------------------------------
    def state(self, table: str) -> str:
        if not self.wh.exists(table):
            return "none"
        fields = ops.live_fields(self.spark, {table: self.wh.table(table).schema}, self.wh.db)
        return ops.schema_audit(fields, self.f).first()["state"]

    def to_migrate(self) -> list[str]:
        """Tables of the warehouse that hold the old or the shadow field, by name."""
        schemas = {t: self.wh.table(t).schema for t in self.wh.table_names()}
        audit = ops.schema_audit(ops.live_fields(self.spark, schemas, self.wh.db), self.f)
        return sorted(r[0] for r in audit.where("needs_migration").select("table_name").collect())

    def targets(self, tables, allow_empty: bool = False) -> list[tuple[str, str | None]]:
        rows = ops.resolve_targets(self.spark, self.control(), tables).collect()
        if not rows and not allow_empty:
            raise MigrationError("no tables to work on")
        return [(r["table_name"], r["status"]) for r in rows]

    def counters(self, table: str) -> DataFrame:
        return ops.verify_counters(self.wh.table(table), self.wh.table(table, backup=True), self.f)

    # phases -------------------------------------------------------------------------
    def prepare(self, tables) -> None:
        """Phase 1: add the shadow, back up, check counts, register as prepared.

        'all' takes the tables that hold the old or the shadow field.  A backup taken earlier keeps its rows
        and gains the shadow.
        """
        names = ops.parse_table_list(tables)
        if names is None:
            names = self.to_migrate()
        for table in names:
            status, state = self.status(table), self.state(table)
            if status in ("prepared", "converting", "converted"):
                continue
            if state == "final_only":
                if status is None:
                    self.set(table, status="finalized")
                continue
            if state not in ("old_only", "old_and_shadow"):
                raise MigrationError(f"{table}: prepare refuses state {state}")
            if state == "old_only":
                self.wh.replace(table, ops.add_shadow(self.wh.table(table), self.f))
            if not self.wh.create(table, self.wh.table(table), backup=True):
                older = self.wh.table(table, backup=True)
                if self.f.shadow not in older.schema[self.f.struct].dataType.fieldNames():
                    self.wh.replace(table, ops.add_shadow(older, self.f), backup=True)
            c = ops.row_counts(self.wh.table(table), self.wh.table(table, backup=True)).first()
            if not c["prepare_ok"]:
                self.set(table, status="failed", source_count=c["source_count"], backup_count=c["backup_count"],
                         last_error="backup has more rows than the source")
                raise MigrationError(f"{table}: backup larger than source")
            self.set(table, status="prepared", source_count=c["source_count"], backup_count=c["backup_count"],
                     prepare_time=self.clock(), last_error=None)

    def convert(self, tables) -> None:
        """Phase 2, repeatable: back up new and null-valued rows, backfill, verify, record the verdict."""
        for table, status in self.targets(tables):
            if status is None:
                raise MigrationError(f"{table}: not registered")
            if status == "finalized":
                continue
            state = self.state(table)
            if state == "old_only":
                raise MigrationError(f"{table}: no shadow field; run prepare first")
            if state != "old_and_shadow":
                continue
            src, bkp = self.wh.table(table), self.wh.table(table, backup=True)
            delta = ops.watermark_delta(src, bkp, self.f)
            delta_rows = delta.count()
            if delta_rows:
                self.wh.append(table, delta.select(*bkp.columns), backup=True)
            s_null, b_null = ops.null_counts(self.wh.table(table), self.wh.table(table, backup=True), self.f)
            null_delta = 0
            if s_null > b_null:
                refreshed = ops.refreshed_backup(self.wh.table(table), self.wh.table(table, backup=True), self.f)
                self.wh.replace(table, refreshed, backup=True)
                null_delta = s_null - b_null
            if ops.count_stale(self.wh.table(table), self.f):
                self.wh.replace(table, ops.backfill(self.wh.table(table), self.f))
            v = ops.convert_verdict(self.counters(table), table, delta_rows + null_delta).first()
            self.set(table, status=v["status"], source_count=v["source_count"], backup_count=v["backup_count"],
                     converted_count=v["converted_count"], pending_count=v["pending_count"],
                     last_delta_rows=v["last_delta_rows"], last_convert_time=self.clock(),
                     last_error=v["last_error"])

    def finalize(self, tables) -> None:
        """Phase 3: re-verify converted tables, swap the shadow into the old name, check the schema."""
        for table, status in self.targets(tables):
            state = self.state(table)
            if state == "final_and_shadow":
                raise MigrationError(f"{table}: both a final and a shadow field")
            if state == "final_only":
                self.set(table, status="finalized")
                continue
            if state == "old_and_shadow":
                if status != "converted":
                    continue
                check = ops.preflight(self.counters(table)).first()
                if not check["ok"]:
                    self.set(table, status="failed", last_error=check["problems"])
                    continue
                self.wh.replace(table, ops.swap_fields(self.wh.table(table), self.f))
            elif state == "shadow_only":
                h = F.col(self.f.struct)
                renamed = self.wh.table(table).withColumn(
                    self.f.struct, F.when(h.isNotNull(), h.withField(self.f.old, h[self.f.shadow])
                                          .dropFields(self.f.shadow)))
                self.wh.replace(table, renamed)
            else:
                continue
            if self.state(table) != "final_only":
                raise MigrationError(f"{table}: schema after the swap is not final")
            self.set(table, status="finalized", finalize_time=self.clock(), last_error=None)

    def run(self, table: str) -> None:
        """All phases in turn; fails with the old field kept if a check fails.

        Each phase leaves alone what is done already, so a run that stopped anywhere goes on where it was.
        """
        if self.status(table) == "finalized" and self.state(table) == "final_only":
            return
        for phase, done in ((self.prepare, None), (self.convert, "converted"), (self.finalize, "finalized")):
            phase(table)
            row = self.control().where(F.col("table_name") == table).first()
            if done and row["status"] != done and self.state(table) != "final_only":
                raise MigrationError(f"{table}: {phase.__name__} left it {row['status']}: {row['last_error']}")

    def rollback(self, tables, rollback_confirm: bool = False) -> None:
        """Undo: drop the shadow where the old field survives, else restore from the backup."""
        for table, status in self.targets(tables):
            if status is None:
                continue
            state = self.state(table)
            if state == "old_and_shadow":
                self.wh.replace(table, ops.drop_shadow(self.wh.table(table), self.f))
                self.set(table, status="rolled_back")
            elif state == "old_only":
                self.set(table, status="rolled_back")
            else:
                self.restore(table, rollback_confirm)

    def restore(self, table: str, rollback_confirm: bool) -> None:
        """Replace a table by its backup minus the shadow; rows added since the backup are lost."""
        if not self.wh.exists(table, backup=True):
            self.set(table, status="failed", last_error="no backup to restore from")
            return
        if not rollback_confirm:
            raise MigrationError(f"{table}: restoring from the backup needs rollback_confirm=True")
        self.wh.replace(table, ops.drop_shadow(self.wh.table(table, backup=True), self.f))
        c = ops.row_counts(self.wh.table(table), self.wh.table(table, backup=True)).first()
        if not c["restore_ok"]:
            self.set(table, status="failed", last_error="row count differs from the backup after restore")
            raise MigrationError(f"{table}: restore count mismatch")
        self.set(table, status="rolled_back", source_count=c["source_count"], backup_count=c["backup_count"])

    # superseded single pass ------------------------------------------------------------
    def oneshot(self, catalog_fields: DataFrame, only: list[str] | None = None) -> None:
        """Per worklist table: back up, add and fill the shadow, verify, record times and row count."""
        empty = self.spark.createDataFrame([], TABLES_TO_MIGRATE)
        self.wh.create(WORKLIST, empty)
        worklist = ops.oneshot_worklist(catalog_fields, self.wh.table(WORKLIST), self.f)
        todo = [r[0] for r in worklist.where("todo").select("table_name").collect()]
        self.wh.replace(WORKLIST, worklist.drop("todo"))
        for table in todo:
            if only is not None and table not in only:
                continue
            if not self.wh.exists(table):
                continue
            self._worklist_set(table, status="started", start_time=self.clock())
            self.wh.create(table, self.wh.table(table), backup=True)
            c = ops.row_counts(self.wh.table(table), self.wh.table(table, backup=True)).first()
            if not c["restore_ok"]:
                raise MigrationError(f"{table}: backup count differs from source")
            filled = ops.oneshot_fill(ops.add_shadow(self.wh.table(table), self.f), self.f)
            self.wh.replace(table, filled)
            v = ops.oneshot_verify(self.wh.table(table), self.wh.table(table, backup=True), self.f).first()
            if not v["ok"]:
                raise MigrationError(f"{table}: one-shot verification failed")
            self._worklist_set(table, status="done", end_time=self.clock(), record_count=c["source_count"])

    def _worklist_set(self, table: str, **values) -> None:
        wl = self.wh.table(WORKLIST)
        hit = F.col("table_name") == table
        types = {f.name: f.dataType for f in TABLES_TO_MIGRATE.fields}
        cols = [F.when(hit, F.lit(values[n]).cast(types[n])).otherwise(F.col(n)).alias(n) if n in values
                else F.col(n) for n in TABLES_TO_MIGRATE.fieldNames()]
        self.wh.replace(WORKLIST, wl.select(*cols))


# ---------------------------------------------------------------- published results

def _warehouse(spark: SparkSession, folder: str, tables: list[str], backup_of: str | None = None) -> Warehouse:
    wh = Warehouse.scratch(spark)
    for name in tables:
        wh.load(folder, name)
    if backup_of:
        wh.load(folder, f"{backup_of}_backup", as_name=backup_of, backup=True)
    return wh


def migration_schema_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog table: struct type, which fields it has, its state, and whether to migrate it."""
    return ops.schema_audit(load(spark, folder, "catalog_fields"))


DEFAULT_TARGETS = " audit_events, ,orders_raw,unknown_tbl,audit_events "


def migration_targets(spark: SparkSession, folder: str, tables=DEFAULT_TARGETS) -> DataFrame:
    """Tables a phase works on, resolved from ``tables``, with their control status."""
    return ops.resolve_targets(spark, load(spark, folder, "migration_control"), tables)


def migration_phase_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Action of each phase for each table given its live schema and control status."""
    audit = ops.schema_audit(load(spark, folder, "catalog_fields"))
    return ops.phase_plan(audit, load(spark, folder, "migration_control"))


def nested_field_add(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite landing_events with a null shadow timestamp inside ``headers``."""
    wh = _warehouse(spark, folder, ["landing_events"])
    wh.replace("landing_events", ops.add_shadow(wh.table("landing_events")))
    return wh.table("landing_events")


def backup_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Back up landing_events unless a backup exists; refuse a source without the old field."""
    wh = _warehouse(spark, folder, ["landing_events"])
    src = wh.table("landing_events")
    state = ops.schema_audit(ops.live_fields(spark, {"landing_events": src.schema}, wh.db)).first()
    if not state["has_bigint"]:
        raise MigrationError("source has no bigint old field; backup refused")
    wh.create("landing_events", src, backup=True)
    return wh.table("landing_events", backup=True)


def row_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of audit_events and its backup under the prepare and restore rules."""
    return ops.row_counts(load(spark, folder, "audit_events"), load(spark, folder, "audit_events_backup"))


def delta_backup_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows above the backup's newest old value; they are appended to the backup."""
    wh = _warehouse(spark, folder, ["audit_events"], backup_of="audit_events")
    delta = ops.watermark_delta(wh.table("audit_events"), wh.table("audit_events", backup=True))
    path = wh.qualified("watermark_delta")
    delta.write.saveAsTable(path)
    wh.append("audit_events", spark.table(path), backup=True)
    return spark.table(path)


def delta_backup_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the backup's null-valued rows when the source has more; report counts and delta."""
    wh = _warehouse(spark, folder, ["audit_events"], backup_of="audit_events")
    s_null, b_null = ops.null_counts(wh.table("audit_events"), wh.table("audit_events", backup=True))
    delta = 0
    if s_null > b_null:
        wh.replace("audit_events", ops.refreshed_backup(wh.table("audit_events"),
                                                        wh.table("audit_events", backup=True)), backup=True)
        delta = s_null - b_null
    return spark.createDataFrame([(s_null, b_null, delta)], "src_null bigint, bkp_null bigint, null_delta bigint")


def backup_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Find every row in which audit_events and its backup differ, and append what the backup lacks.

    Returns the list of differences, as it was before rows were appended.
    """
    wh = Warehouse.scratch(spark)
    wh.load(folder, "audit_events_backup", as_name="audit_events", backup=True)
    return repair_backup(wh, load(spark, folder, "audit_events"), "audit_events", "record_id")


def repair_backup(wh: Warehouse, source: DataFrame, table: str, key: str) -> DataFrame:
    """Write the differences between a table and its backup, then append the rows that the backup lacks.

    Nothing is removed or overwritten on either side, and a second run finds nothing more to append.
    """
    backup = wh.table(table, backup=True)
    found = stage(wh.spark, reconcile.differences(source, backup, key), "backup-differences")
    lacking = reconcile.lacking_rows(source, found, key)
    if not found.where("appended > 0").isEmpty():
        wh.append(table, lacking.select(*backup.columns), backup=True)
    return found


def migration_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate landing_events from its epoch-millis field to a timestamp in one run; returns the finalized table."""
    wh = _warehouse(spark, folder, ["landing_events"])
    Migration(wh).run("landing_events")
    return wh.table("landing_events")


def epoch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite audit_events with stale shadows set from the old millis; logs the rows changed.

    ``epoch_backfill_count`` gives the same count as a table.
    """
    wh = _warehouse(spark, folder, ["audit_events"])
    changed = ops.count_stale(wh.table("audit_events"))
    if changed:
        wh.replace("audit_events", ops.backfill(wh.table("audit_events")))
    LOG.info("epoch_backfill changed %d rows", changed)
    return wh.table("audit_events")


def epoch_backfill_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of rows epoch_backfill changes (stale shadows)."""
    a = load(spark, folder, "audit_events")
    return a.agg(F.count_if(F.coalesce(ops.stale(), F.lit(False))).alias("rows_changed"))


def migration_verify(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve verification counters of audit_events against its backup."""
    return ops.verify_counters(load(spark, folder, "audit_events"), load(spark, folder, "audit_events_backup"))


def convert_verdict(spark: SparkSession, folder: str, delta_rows: int = 0) -> DataFrame:
    """New control status and counts of audit_events from its verification counters."""
    return ops.convert_verdict(migration_verify(spark, folder), "audit_events", delta_rows)


def finalize_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons to keep the old field of audit_events, from fresh counters."""
    return ops.preflight(migration_verify(spark, folder))


def nested_field_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite audit_events with the shadow in the old field's name; fail if the schema is not final."""
    wh = _warehouse(spark, folder, ["audit_events"])
    wh.replace("audit_events", ops.swap_fields(wh.table("audit_events")))
    out = wh.table("audit_events")
    h = out.schema["headers"].dataType
    if h["processedAt"].dataType != T.TimestampType() or "processedAt_ts" in h.fieldNames():
        raise MigrationError("headers.processedAt is not the final timestamp after the swap")
    return out


def rollback_drop_field(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite audit_events without the shadow and mark it rolled back."""
    wh = _warehouse(spark, folder, ["audit_events", CONTROL])
    mig = Migration(wh)
    wh.replace("audit_events", ops.drop_shadow(wh.table("audit_events")))
    mig.set("audit_events", status="rolled_back")
    return wh.table("audit_events")


def rollback_restore(spark: SparkSession, folder: str, rollback_confirm: bool = False) -> DataFrame:
    """Replace audit_events by its backup minus the shadow; needs ``rollback_confirm``."""
    wh = _warehouse(spark, folder, ["audit_events", CONTROL], backup_of="audit_events")
    Migration(wh).restore("audit_events", rollback_confirm)
    return wh.table("audit_events")


def rollback_restore_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """The restore of audit_events from its backup, confirmed by the caller."""
    return rollback_restore(spark, folder, rollback_confirm=True)


DEFAULT_UPSERTS = [
    ("audit_events", {"status": "converted", "last_error": None}),
    ("new_tbl", {"status": "prepared"}),
]


def control_upsert(spark: SparkSession, folder: str, upserts=None) -> DataFrame:
    """Apply control-row upserts and return the whole control table."""
    wh = _warehouse(spark, folder, [CONTROL])
    mig = Migration(wh)
    for table, assignments in (upserts or DEFAULT_UPSERTS):
        mig.set(table, **assignments)
    return mig.control()


def migration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The status report: control rows with counts as text and tables per status."""
    return ops.report(load(spark, folder, "migration_control"))


def oneshot_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The one-shot worklist with unseen candidates registered as pending, and what is left to do."""
    wh = _warehouse(spark, folder, [WORKLIST])
    wl = ops.oneshot_worklist(load(spark, folder, "catalog_fields"), wh.table(WORKLIST))
    wh.replace(WORKLIST, wl)
    return wh.table(WORKLIST)


def oneshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """landing_events with the shadow set on every row from the old millis."""
    return ops.oneshot_fill(ops.add_shadow(load(spark, folder, "landing_events")))


def oneshot_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip mismatches of audit_events and its timestamps against the backup's bigints."""
    return ops.oneshot_verify(load(spark, folder, "audit_events"), load(spark, folder, "audit_events_backup"))


CONVERT_COLUMNS = ["table_name", "status", "source_count", "backup_count", "converted_count", "pending_count",
                   "last_delta_rows"]


def migration_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Phase 2 on audit_events against its backup; returns its control row after the run."""
    wh = _warehouse(spark, folder, ["audit_events", CONTROL], backup_of="audit_events")
    mig = Migration(wh)
    mig.convert("audit_events")
    return mig.control().where(F.col("table_name") == "audit_events").select(*CONVERT_COLUMNS)


def migration_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Undo on audit_events (its old field survives, so the shadow is dropped); returns its control row."""
    wh = _warehouse(spark, folder, ["audit_events", CONTROL], backup_of="audit_events")
    mig = Migration(wh)
    mig.rollback("audit_events")
    return mig.control().where(F.col("table_name") == "audit_events")


def migration_oneshot(spark: SparkSession, folder: str) -> DataFrame:
    """The one-shot pass with landing_events as the only table to do; returns its worklist row."""
    wh = _warehouse(spark, folder, ["landing_events", WORKLIST])
    mig = Migration(wh)
    mig.oneshot(load(spark, folder, "catalog_fields"), only=["landing_events"])
    return wh.table(WORKLIST).where(F.col("table_name") == "landing_events")


# SQL statement (DuckDB dialect) of the verification counters and related checks.
MIGRATION_VERIFY_SQL = """
WITH s AS (SELECT headers.processedAt AS old,
                  epoch_us(headers.processedAt_ts) // 1000 AS ts_ms FROM audit_events),
     b AS (SELECT headers.processedAt AS old FROM audit_events_backup)
SELECT
  (SELECT count(*) FILTER (WHERE old IS NOT NULL AND ts_ms IS NOT NULL AND old <> ts_ms) FROM s) AS corrupt,
  (SELECT count(*) FILTER (WHERE old IS NOT NULL AND ts_ms IS NULL) FROM s) AS unconverted,
  (SELECT count(ts_ms) FROM s) AS ts_cnt,
  (SELECT coalesce(sum(ts_ms::HUGEINT), 0)::DECIMAL(38,0) FROM s) AS ts_sum,
  (SELECT count(old) FROM s) AS src_bigint_cnt,
  (SELECT coalesce(sum(old::HUGEINT), 0)::DECIMAL(38,0) FROM s) AS src_bigint_sum,
  (SELECT count(*) FILTER (WHERE old IS NULL) FROM s) AS src_null,
  (SELECT count(*) FROM s) AS src_total,
  (SELECT count(old) FROM b) AS bkp_bigint_cnt,
  (SELECT coalesce(sum(old::HUGEINT), 0)::DECIMAL(38,0) FROM b) AS bkp_bigint_sum,
  (SELECT count(*) FILTER (WHERE old IS NULL) FROM b) AS bkp_null,
  (SELECT count(*) FROM b) AS bkp_total
"""

FINALIZE_PREFLIGHT_SQL = "WITH v AS (" + MIGRATION_VERIFY_SQL + """), r AS (
  SELECT list_filter([
    CASE WHEN corrupt > 0 THEN corrupt || ' corrupt row(s) (timestamp does not round-trip)' END,
    CASE WHEN unconverted > 0 THEN unconverted || ' unconverted row(s)' END,
    CASE WHEN src_bigint_cnt <> bkp_bigint_cnt OR src_bigint_sum <> bkp_bigint_sum
         THEN 'bigint count/sum mismatch vs backup' END,
    CASE WHEN src_null <> bkp_null OR src_total <> bkp_total
         THEN 'NULL/total count mismatch vs backup (src null=' || src_null || '/total=' || src_total
              || ', bkp null=' || bkp_null || '/total=' || bkp_total || ')' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM v
)
SELECT len(reasons) = 0 AS ok,
       CASE WHEN len(reasons) > 0 THEN 'finalize pre-flight failed: ' || array_to_string(reasons, '; ') END AS problems
FROM r
"""

ONESHOT_VERIFY_SQL = """
WITH s AS (SELECT headers.processedAt AS old, epoch_us(headers.processedAt_ts) // 1000 AS ts_ms FROM audit_events),
     b AS (SELECT headers.processedAt AS old FROM audit_events_backup),
     x AS (
  SELECT (SELECT count(*) FILTER (WHERE ts_ms IS DISTINCT FROM old) FROM s) AS fwd_mismatch,
         (SELECT count(ts_ms) FROM s) AS ts_cnt,
         (SELECT sum(ts_ms::HUGEINT)::DECIMAL(38,0) FROM s) AS ts_sum,
         (SELECT count(old) FROM b) AS old_cnt,
         (SELECT sum(old::HUGEINT)::DECIMAL(38,0) FROM b) AS old_sum
)
SELECT *, fwd_mismatch = 0 AND ts_cnt = old_cnt AND ts_sum = old_sum AS ok FROM x
"""

# The default target list: names trimmed, blanks dropped, repeats once.
MIGRATION_TARGETS_SQL = """
WITH n AS (
  SELECT DISTINCT trim(x) AS table_name
  FROM unnest(string_split(' audit_events, ,orders_raw,unknown_tbl,audit_events ', ',')) AS t(x)
  WHERE trim(x) <> ''
)
SELECT n.table_name, c.status FROM n LEFT JOIN migration_control c USING (table_name)
"""

# The new one-shot worklist: existing rows, plus unseen bigint candidates as pending.
ONESHOT_WORKLIST_SQL = """
WITH c AS (
  SELECT DISTINCT table_name FROM catalog_fields
  WHERE field_path = 'headers.processedAt' AND data_type = 'bigint'
    AND table_name NOT IN ('migration_control', 'tables_to_migrate')
), w AS (
  SELECT table_name, status, start_time, end_time, record_count FROM tables_to_migrate
  UNION ALL
  SELECT table_name, 'pending', NULL, NULL, NULL FROM c
  WHERE table_name NOT IN (SELECT table_name FROM tables_to_migrate)
)
SELECT w.*, w.table_name IN (SELECT table_name FROM c) AND w.status <> 'done' AS todo FROM w
"""

# The new control row of audit_events from its counters (no delta rows), with this library's reason texts.
CONVERT_VERDICT_SQL = "WITH v AS (" + MIGRATION_VERIFY_SQL + """), k AS (
  SELECT *, src_bigint_cnt = bkp_bigint_cnt AND src_bigint_sum = bkp_bigint_sum
            AND src_null = bkp_null AND src_total = bkp_total AS same
  FROM v
)
SELECT 'audit_events' AS table_name,
       CASE WHEN corrupt > 0 THEN 'failed' WHEN unconverted = 0 AND same THEN 'converted' ELSE 'converting' END
         AS status,
       src_total AS source_count, bkp_total AS backup_count, ts_cnt AS converted_count,
       unconverted AS pending_count, CAST(0 AS BIGINT) AS last_delta_rows,
       CASE WHEN corrupt > 0 THEN corrupt || ' corrupt row(s) (timestamp does not round-trip)'
            WHEN unconverted = 0 AND same THEN NULL
            ELSE nullif(concat_ws('; ', CASE WHEN unconverted > 0 THEN unconverted || ' unconverted row(s)' END,
                                  CASE WHEN NOT same THEN 'counts differ from backup' END), '') END AS last_error
FROM k
"""

# Rows of the backfills and the delta backup (struct-valued: the shadow field inside headers).
EPOCH_BACKFILL_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(
         processedAt := headers.processedAt, source := headers.source,
         processedAt_ts := CASE WHEN headers.processedAt IS NOT NULL
                                 AND (headers.processedAt_ts IS NULL
                                      OR epoch_ms(headers.processedAt_ts) <> headers.processedAt)
                                THEN make_timestamp(headers.processedAt * 1000)::TIMESTAMPTZ
                                ELSE headers.processedAt_ts END) END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM audit_events
"""

ONESHOT_BACKFILL_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(
         processedAt := headers.processedAt, source := headers.source,
         processedAt_ts := make_timestamp(headers.processedAt * 1000)::TIMESTAMPTZ) END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM landing_events
"""

DELTA_BACKUP_WATERMARK_SQL = """
WITH m AS (SELECT max(headers.processedAt) AS m FROM audit_events_backup)
SELECT a.* FROM audit_events a, m
WHERE a.headers.processedAt IS NOT NULL AND (m.m IS NULL OR a.headers.processedAt > m.m)
"""

# Rows after adding, dropping or swapping the shadow field, of a fresh backup and of the
# confirmed restore; the null-row refresh counts of the delta backup.
NESTED_FIELD_ADD_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(
         processedAt := headers.processedAt, source := headers.source, processedAt_ts := NULL::TIMESTAMPTZ) END
         AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM landing_events
"""

ROLLBACK_DROP_FIELD_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(processedAt := headers.processedAt, source := headers.source)
       END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM audit_events
"""

NESTED_FIELD_SWAP_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(source := headers.source, processedAt := headers.processedAt_ts)
       END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM audit_events
"""

BACKUP_SNAPSHOT_SQL = """
SELECT * FROM landing_events
"""

ROLLBACK_RESTORE_SQL = """
SELECT record_id,
       CASE WHEN headers IS NULL THEN NULL ELSE struct_pack(processedAt := headers.processedAt, source := headers.source)
       END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM audit_events_backup
"""

DELTA_BACKUP_NULLS_SQL = """
WITH c AS (
  SELECT (SELECT count(*) FROM audit_events WHERE headers.processedAt IS NULL) AS src_null,
         (SELECT count(*) FROM audit_events_backup WHERE headers.processedAt IS NULL) AS bkp_null
)
SELECT src_null, bkp_null, CASE WHEN src_null > bkp_null THEN src_null - bkp_null ELSE 0 END AS null_delta FROM c
"""

ROW_COUNT_RECONCILE_SQL = """
SELECT s.n AS source_count, b.n AS backup_count, b.n <= s.n AS prepare_ok, b.n = s.n AS restore_ok
FROM (SELECT count(*) AS n FROM audit_events) s, (SELECT count(*) AS n FROM audit_events_backup) b
"""

MIGRATION_SCHEMA_AUDIT_SQL = """
WITH a AS (
  SELECT db_name, table_name,
         max(CASE WHEN field_path = 'headers' THEN data_type END) AS htype,
         bool_or(field_path = 'headers.processedAt' AND data_type = 'bigint') AS has_bigint,
         bool_or(field_path = 'headers.processedAt_ts' AND data_type = 'timestamp') AS has_ts_col,
         bool_or(field_path = 'headers.processedAt' AND data_type = 'timestamp') AS has_final
  FROM catalog_fields GROUP BY ALL
)
SELECT *,
  CASE WHEN has_bigint AND NOT has_ts_col THEN 'old_only'
       WHEN has_bigint AND has_ts_col THEN 'old_and_shadow'
       WHEN has_ts_col AND NOT has_bigint AND NOT has_final THEN 'shadow_only'
       WHEN has_final AND NOT has_ts_col THEN 'final_only'
       WHEN has_final AND has_ts_col THEN 'final_and_shadow'
       ELSE 'none' END AS state,
  (has_bigint OR has_ts_col) AND table_name NOT IN ('migration_control', 'tables_to_migrate') AS needs_migration
FROM a
"""

MIGRATION_REPORT_SQL = """
SELECT table_name, status,
       coalesce(CAST(source_count AS VARCHAR), '-') AS src_cnt, coalesce(CAST(backup_count AS VARCHAR), '-') AS bkp_cnt,
       coalesce(CAST(converted_count AS VARCHAR), '-') AS converted,
       coalesce(CAST(pending_count AS VARCHAR), '-') AS pending,
       updated_at, coalesce(last_error, '') AS last_error,
       count(*) OVER (PARTITION BY status) AS status_tables
FROM migration_control
"""

# The action of each phase per table: prepare for tables that need migrating, the other
# phases for registered tables, chosen from the live schema state and the control status.
MIGRATION_PHASE_PLAN_SQL = "WITH a AS (" + MIGRATION_SCHEMA_AUDIT_SQL + """), t AS (
  SELECT 'prepare' AS phase, a.table_name, a.state, c.status
  FROM a LEFT JOIN migration_control c USING (table_name) WHERE a.needs_migration
  UNION ALL
  SELECT p.phase, c.table_name, a.state, c.status
  FROM migration_control c CROSS JOIN (VALUES ('convert'), ('finalize'), ('rollback')) AS p(phase)
  LEFT JOIN a USING (table_name)
)
SELECT phase, table_name, state, status,
  CASE phase
    WHEN 'prepare' THEN CASE WHEN status IN ('prepared', 'converting', 'converted') THEN 'skip'
                             WHEN state = 'old_only' THEN 'add_shadow_backup'
                             WHEN state = 'old_and_shadow' THEN 'backup' ELSE 'refuse' END
    WHEN 'convert' THEN CASE WHEN status IS NULL THEN 'refuse' WHEN status = 'finalized' THEN 'skip'
                             WHEN state = 'old_only' THEN 'refuse' WHEN state = 'old_and_shadow' THEN 'convert'
                             ELSE 'skip' END
    WHEN 'finalize' THEN CASE WHEN state = 'final_and_shadow' THEN 'refuse'
                              WHEN state = 'old_and_shadow' AND status = 'converted' THEN 'preflight_swap'
                              WHEN state = 'old_and_shadow' THEN 'skip'
                              WHEN state = 'shadow_only' THEN 'rename'
                              WHEN state = 'final_only' THEN 'mark_finalized' ELSE 'skip' END
    ELSE CASE WHEN status IS NULL THEN 'skip' WHEN state = 'old_and_shadow' THEN 'drop_shadow'
              WHEN state = 'old_only' THEN 'mark_rolled_back' ELSE 'restore' END
  END AS action
FROM t
"""

BACKUP_REPAIR_SQL = """
WITH u AS (
  SELECT true AS own, record_id, headers.processedAt AS p, headers.source AS s, kind, account_ref, amount, tags, body, event_date FROM audit_events
  UNION ALL
  SELECT false, record_id, headers.processedAt, headers.source, kind, account_ref, amount, tags, body, event_date FROM audit_events_backup
), g AS (
  SELECT record_id, count(*) FILTER (WHERE own) AS source_rows, count(*) FILTER (WHERE NOT own) AS backup_rows,
         any_value(u) FILTER (WHERE own) AS a, any_value(u) FILTER (WHERE NOT own) AS b
  FROM u GROUP BY record_id
), d AS (
  SELECT *, CASE WHEN source_rows = 0 OR backup_rows = 0 THEN [] ELSE list_filter([
    CASE WHEN a.account_ref IS DISTINCT FROM b.account_ref THEN 'account_ref' END, CASE WHEN a.amount IS DISTINCT FROM b.amount THEN 'amount' END,
    CASE WHEN a.body IS DISTINCT FROM b.body THEN 'body' END, CASE WHEN a.event_date IS DISTINCT FROM b.event_date THEN 'event_date' END,
    CASE WHEN a.p IS DISTINCT FROM b.p OR a.s IS DISTINCT FROM b.s THEN 'headers' END,
    CASE WHEN a.kind IS DISTINCT FROM b.kind THEN 'kind' END, CASE WHEN a.tags IS DISTINCT FROM b.tags THEN 'tags' END
  ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM g
)
SELECT record_id,
       CASE WHEN backup_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' WHEN len(changed_columns) > 0 THEN 'changed' ELSE 'copies' END AS difference,
       source_rows, backup_rows, changed_columns,
       CASE WHEN backup_rows = 0 OR len(changed_columns) = 0 THEN greatest(source_rows - backup_rows, 0) ELSE 0 END AS appended
FROM d WHERE source_rows <> backup_rows OR len(changed_columns) > 0
"""

MIGRATION_FULL_RUN_SQL = """
SELECT record_id,
       CASE WHEN headers IS NOT NULL THEN {'source': headers.source, 'processedAt': make_timestamp(headers.processedAt * 1000)} END AS headers,
       kind, account_ref, amount, tags, body, event_date
FROM landing_events
"""
