"""Each query with a SQL statement of its result returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from runlens.plans import eventlog
from tests.compare import assert_same


def test_untagged_sql_executions(spark, sf001, duck):
    assert_same(eventlog.eventlog_sql_executions(spark, sf001, tag=None), duck, eventlog.SQL_EXECUTIONS_ALL_SQL)
