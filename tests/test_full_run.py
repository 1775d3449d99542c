"""The whole migration in one run, stopped at every write and started again."""

from __future__ import annotations

import pytest

from runlens.plans.migration import Migration, MigrationError
from runlens.plans.warehouse import Warehouse

COLUMNS = "record_id bigint, headers struct<processedAt: bigint, source: string>, kind string"
ROWS = [(1, (1_772_000_000_123, "a"), "x"), (1, (1_772_000_000_123, "a"), "x"), (2, (None, "b"), "y"), (3, None, None), (4, (1_772_000_000, None), "")]


class Stop(Exception):
    pass


class Stopping(Warehouse):
    """Fails instead of its n-th write."""

    left = 10**9

    def _count(self):
        self.left -= 1
        if self.left < 0:
            raise Stop

    def replace(self, *args, **options):
        self._count()
        super().replace(*args, **options)

    def create(self, *args, **options):
        self._count()
        return super().create(*args, **options)


def state(wh, migration):
    rows = sorted(map(repr, wh.table("events").collect()))
    backup = sorted(repr((r.record_id, r.headers and r.headers.processedAt)) for r in wh.table("events", backup=True).collect())
    control = migration.control().where("table_name = 'events'").select("status", "pending_count", "source_count", "backup_count", "last_error")
    return wh.table("events").schema, rows, backup, [tuple(r) for r in control.collect()]


def test_stop_and_resume_anywhere(spark):
    wh = Stopping.scratch(spark)
    wh.create("events", spark.createDataFrame(ROWS, COLUMNS))
    migration = Migration(wh)
    before = wh.left
    migration.run("events")
    writes, wanted = before - wh.left, state(wh, migration)
    assert [f.name for f in wanted[0]["headers"].dataType] == ["source", "processedAt"]
    assert wanted[2] == sorted(repr((i, h and h[0])) for i, h, _ in ROWS)
    assert wanted[3] == [("finalized", 0, len(ROWS), len(ROWS), None)]
    updated = migration.control().collect()
    migration.run("events")  # a second run changes nothing
    assert migration.control().collect() == updated and state(wh, migration) == wanted
    for stop in range(writes):
        wh = Stopping.scratch(spark)
        wh.create("events", spark.createDataFrame(ROWS, COLUMNS))
        migration = Migration(wh)
        wh.left = stop
        with pytest.raises(Stop):
            migration.run("events")
        wh.left = 10**9
        migration.run("events")
        assert state(wh, migration) == wanted, stop


def test_failed_check_keeps_the_old_field(spark):
    wh = Warehouse.scratch(spark)
    source = spark.createDataFrame(ROWS, COLUMNS)
    wh.create("events", source)
    wh.create("events", source.union(source), backup=True)
    with pytest.raises(MigrationError):
        Migration(wh).run("events")
    assert "processedAt" in wh.table("events").schema["headers"].dataType.fieldNames()
    assert wh.table("events").schema["headers"].dataType["processedAt"].dataType.simpleString() == "bigint"
