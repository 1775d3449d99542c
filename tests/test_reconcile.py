"""Repair of a backup: the kinds of difference, what is appended, and a second run."""

from __future__ import annotations

from collections import Counter

from runlens.plans.migration import repair_backup
from runlens.plans.warehouse import Warehouse

COLUMNS = "id bigint, headers struct<processedAt: bigint, source: string, processedAt_ts: timestamp>, amount double, tags array<string>, text string"
SAME = (1, (5, "x", None), 1.0, ["a", None], "t")
# made-up rows: (id, source rows, backup rows, difference, changed columns, appended)
CASES = [
    (1, [SAME], [SAME], None, [], 0),
    (2, [((5, "x", None), 1.0, ["a"], "t")] * 2, [], "missing", [], 2),
    (3, [], [((5, "x", None), 1.0, ["a"], "t")], "extra", [], 0),
    (4, [((5, None, None), 0.0, [], "t")] * 3, [((5, None, None), -0.0, [], "t")], "copies", [], 2),
    (5, [((5, None, None), 0.0, [], "t")], [((5, None, None), 0.0, [], "t")] * 2, "copies", [], 0),
    (6, [(None, float("nan"), None, None)], [((None, None, None), float("nan"), None, None)], None, [], 0),
    (7, [((5, "x", None), 1.0, ["a", None], "t")] * 2, [((6, "x", None), 1.0, [None, "a"], "t ")], "changed", ["headers", "tags", "text"], 0),
    (8, [((5, "x", None), None, [], "")], [((5, "x", None), 0.0, None, None)], "changed", ["amount", "tags", "text"], 0),
]


def table(spark, side):
    rows = [(case[0], *row[-4:]) for case in CASES for row in case[side]]
    return spark.createDataFrame(rows, COLUMNS)


def test_differences_and_second_run(spark):
    wh = Warehouse.scratch(spark)
    source, backup = table(spark, 1), table(spark, 2)
    wh.create("rows", backup, backup=True)
    found = {r.id: tuple(r)[1:] for r in repair_backup(wh, source, "rows", "id").collect()}
    assert found == {i: (kind, len(a), len(b), changed, more) for i, a, b, kind, changed, more in CASES if kind}
    after = Counter(r.id for r in wh.table("rows", backup=True).collect())
    assert after == Counter({i: len(b) + more for i, _, b, _, _, more in CASES})
    added = wh.table("rows", backup=True).where("id = 2").first()
    assert added == source.where("id = 2").first()
    again = repair_backup(wh, source, "rows", "id")
    assert again.where("appended > 0").count() == 0
    assert Counter(r.id for r in wh.table("rows", backup=True).collect()) == after
