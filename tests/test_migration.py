"""The migration phases walked through on a three-row table built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runlens.operators import migration as ops
from runlens.plans.migration import Migration, MigrationError
from runlens.plans.warehouse import Warehouse

CLOCK = dt.datetime(2026, 3, 2, 12, 0, 0)


def rows(spark, values, start_id=0):
    data = [(start_id + i, None if v is None else {"processedAt": v, "source": "s"}) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "id bigint, headers struct<processedAt: bigint, source: string>")


def with_shadow(df):
    return ops.add_shadow(df)


def control_row(mig, table="t"):
    return mig.control().where(F.col("table_name") == table).first()


@pytest.fixture()
def prepared(spark):
    wh = Warehouse.scratch(spark, prefix="test")
    wh.create("t", rows(spark, [1000, 2000, None]))
    mig = Migration(wh, clock=lambda: CLOCK)
    mig.prepare(["t"])
    return wh, mig



def test_prepare_then_convert_twice(spark, prepared):
    wh, mig = prepared
    r = control_row(mig)
    assert (r["status"], r["source_count"], r["backup_count"]) == ("prepared", 3, 3)
    wh.append("t", with_shadow(rows(spark, [3000, None], start_id=10)))
    mig.convert("t")
    r = control_row(mig)
    assert (r["status"], r["last_delta_rows"], r["converted_count"]) == ("converted", 2, 3)
    c = mig.counters("t").first()
    assert c["src_bigint_sum"] == c["bkp_bigint_sum"] == 6000
    mig.convert("t")
    assert (control_row(mig)["status"], control_row(mig)["last_delta_rows"]) == ("converted", 0)



def test_late_row_keeps_converting(spark, prepared):
    wh, mig = prepared
    wh.append("t", with_shadow(rows(spark, [3000, None], start_id=10)))
    mig.convert("t")
    wh.append("t", with_shadow(rows(spark, [3000], start_id=20)))
    mig.convert("t")
    assert control_row(mig)["status"] == "converting"
    mig.finalize("t")
    assert mig.state("t") == "old_and_shadow"


def test_finalize_preflight_failure_keeps_schema(spark, prepared):
    wh, mig = prepared
    wh.append("t", with_shadow(rows(spark, [3000, None], start_id=10)))
    mig.convert("t")
    wh.append("t", with_shadow(rows(spark, [4000], start_id=30)))
    mig.finalize("t")
    r = control_row(mig)
    assert r["status"] == "failed" and r["last_error"].count(";") == 2
    assert mig.state("t") == "old_and_shadow"


def test_finalize_then_restore_needs_confirmation(spark, prepared):
    wh, mig = prepared
    wh.append("t", with_shadow(rows(spark, [3000, None], start_id=10)))
    mig.convert("t")
    mig.finalize("t")
    assert control_row(mig)["status"] == "finalized" and mig.state("t") == "final_only"
    swapped = wh.table("t")
    assert swapped.schema["headers"].dataType.simpleString() == "struct<source:string,processedAt:timestamp>"
    wh.append("t", swapped.limit(1).withColumn("id", F.lit(99).cast("bigint")))
    with pytest.raises(MigrationError):
        mig.rollback("t")
    mig.rollback("t", rollback_confirm=True)
    assert control_row(mig)["status"] == "rolled_back"
    assert wh.table("t").count() == 5 and mig.state("t") == "old_only"


def test_rollback_drops_shadow(spark, prepared):
    wh, mig = prepared
    mig.rollback("t")
    assert mig.state("t") == "old_only" and control_row(mig)["status"] == "rolled_back"


def test_verify_empty_and_large_sums(spark):
    empty = rows(spark, [])
    c = ops.verify_counters(with_shadow(empty), empty).first()
    assert all(v == 0 for v in c.asDict().values())
    big = spark.range(6_000_000).select(F.struct((F.lit(1_780_000_000_000) + F.col("id")).alias("processedAt"),
                                                 F.lit("s").alias("source")).alias("headers"))
    c = ops.verify_counters(ops.backfill(with_shadow(big)), big).first()
    assert c["src_bigint_sum"] == c["bkp_bigint_sum"] == c["ts_sum"] and c["corrupt"] == 0


def test_upsert_assigns_null_and_keeps_others(spark):
    control = spark.createDataFrame([("a", "converting", 5, None, None, None, None, None, None, None, "late", CLOCK)],
                                    ops.MIGRATION_CONTROL)
    out = ops.control_upsert(spark, control, "a", {"status": "converted", "last_error": None}, CLOCK)
    out = ops.control_upsert(spark, out, "b", {"status": "prepared"}, CLOCK)
    got = {r["table_name"]: r for r in out.collect()}
    assert got["a"]["status"] == "converted" and got["a"]["last_error"] is None and got["a"]["source_count"] == 5
    assert got["b"]["status"] == "prepared" and got["b"]["source_count"] is None


def test_target_list_parsing():
    assert ops.parse_table_list(" audit_events, ,orders_raw,unknown_tbl,audit_events ") == [
        "audit_events", "orders_raw", "unknown_tbl"]
    assert ops.parse_table_list(" ALL ") is None
    assert ops.parse_table_list(["b", " a ", "b"]) == ["b", "a"]


def test_schema_audit_is_exact(spark):
    fields = spark.createDataFrame(
        [("d", "x", "headers", "struct"), ("d", "x", "headers.reprocessedAt", "bigint"),
         ("d", "y", "headers.processedAt", "bigint"), ("d", "migration_control", "headers.processedAt", "bigint")],
        "db_name string, table_name string, field_path string, data_type string")
    got = {r["table_name"]: (r["state"], r["needs_migration"]) for r in ops.schema_audit(fields).collect()}
    assert got == {"x": ("none", False), "y": ("old_only", True), "migration_control": ("old_only", False)}


def test_prepare_all_passes_over_other_tables_and_aligns_an_older_backup(spark):
    wh = Warehouse.scratch(spark, prefix="test")
    wh.create("t", rows(spark, [1000, 2000]))
    wh.create("t", rows(spark, [1000]), backup=True)
    wh.create("unrelated", spark.range(3))
    mig = Migration(wh, clock=lambda: CLOCK)
    mig.prepare("all")
    assert [(r["table_name"], r["status"], r["backup_count"]) for r in mig.control().collect()] == [("t", "prepared", 1)]
    mig.convert("t")
    assert control_row(mig)["status"] == "converted"
