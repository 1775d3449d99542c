"""Which lines are dbt events; all lines are made up for the test."""

from __future__ import annotations

import pytest

from runlens.operators.dbt import is_dbt_event

LINES = [
    ('{"info": {"code": "A"}}\n', True),
    ('\t{"info": {}}\t', True),
    ('{"info": {"msg": "a", "msg": "b"}}', True),
    ('{"info": {"code": "A"}} {"info": {}}', False),
    ('{"info": {}} junk}', False),
    ("{'info': {}}", False),
    ('[{"info": {}}]', False),
    ('{"data": {"info": 1}}', False),
    ('{"info": {"code": ', False),
    ("", False),
    (None, False),
]


@pytest.mark.parametrize("ansi", [False, True])
def test_lines(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", str(ansi).lower())
    try:
        table = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "id int, message string")
        got = table.orderBy("id").select(is_dbt_event(table.message)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert [r[0] for r in got] == [event for _, event in LINES]
