"""Values that are easily misread: times without a date, large totals, event names that are no text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runlens.operators.dbt import dated
from runlens.operators.metrics import error_categories
from runlens.sources.eventlog import parse_events


def test_time_without_a_date_is_unknown(spark):
    rows = spark.createDataFrame([("12:30:00",), ("2026-03-02T12:30:00Z",), ("",), (None,), ("T12",)], "t string")
    found = [r[0] for r in rows.select(dated(F.col("t"))).collect()]
    assert found == [None, dt.datetime(2026, 3, 2, 12, 30), None, None, None]


def test_error_totals_are_plain_whole_numbers(spark):
    rows = [("s", "glue.error.A", "Sum", 1234.0), ("s", "glue.error.B", "Sum", 1e9), ("s", "glue.error.C", "Sum", 0.0)]
    found = error_categories(spark.createDataFrame(rows, "session string, metric string, stat string, value double"))
    assert [r.errors for r in found.collect()] == ["A=1234, B=1000000000"]


def test_only_a_string_names_an_event(spark):
    values = ['{"Event": "Named"}', '{"Event": 5, "x": {"Event": "Nested"}}', '{"Event": "5"}', '{"Event": true}', '{"Event": {"Event": "a"}}',
              '{"x": {"Event": "Nested"}}', '{"Event": null}', '{"Event": ["a"]}', '{"Event": "Cut']
    lines = spark.createDataFrame([("eventlog_v2_a/events_1_a", i, v) for i, v in enumerate(values)], "file_path string, line_number bigint, value string")
    assert [r.line_number for r in parse_events(lines).where("is_event").orderBy("line_number").collect()] == [0, 2]
