"""dbt parsing and the node fold on small lines built here (all made up for the test)."""

from __future__ import annotations

import json

import pytest

from runlens.operators import dbt as ops
from runlens.sources.tables import LOG_LINES

GROUP = "/orchestration/dbt/runs"


def lines(spark, messages, stream="run-1", start_ms=1_700_000_000_000):
    rows = [(str(i), start_ms + i, start_ms + i, GROUP, stream, i, m) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, LOG_LINES)


def event(name="LogModelResult", level="info", msg="", node=None, data=None, ts="2026-02-01T04:00:08Z"):
    d = dict(data or {})
    if node is not None:
        d["node_info"] = node
    return json.dumps({"info": {"ts": ts, "level": level, "code": "T001", "name": name, "invocation_id": "inv-1",
                                "thread": "Thread-1", "msg": msg}, "data": d})


FAILED_TEST = event(
    level="error", msg="\u001b[31m3 rows\u001b[0m without an id",
    node={"unique_id": "test.shop.ids", "node_name": "ids", "resource_type": "test", "node_status": "fail",
          "node_started_at": "2026-02-01T04:00:00", "node_finished_at": "2026-02-01T04:00:07.5"},
    data={"execution_time": 7.25},
)


def test_a_failed_test_between_plain_lines(spark):
    df = lines(spark, ["Running with 4 threads", FAILED_TEST, "Done."])
    node = ops.fold_nodes(ops.dbt_events(df)).collect()
    assert [(n["node_name"], n["status"], n["duration_s"], n["message"]) for n in node] == [("ids", "fail", 7.25, "3 rows without an id")]
    assert ops.rejected_lines(df.unionAll(df)).collect()[0]["rejected"] == 2


def test_duration_from_span_without_execution_time(spark):
    no_exec = FAILED_TEST.replace('"execution_time": 7.25, ', "")
    node = ops.fold_nodes(ops.dbt_events(lines(spark, [no_exec]))).collect()[0]
    assert node["duration_s"] == 7.5


def test_rejected_kinds(spark):
    df = lines(spark, ["[1]", '{"a":1}', None, '{"info":null}', "{'info': 1}", '{"info": {}} junk', ""])
    assert ops.rejected_lines(df).collect()[0]["rejected"] == 6
    kept = ops.dbt_events(df).collect()
    assert len(kept) == 1 and kept[0]["msg"] == ""


@pytest.mark.parametrize("statuses,expected", [
    (["started", "success", "running"], "success"),
    (["error", "success"], "success"),
    (["None"], "unknown"),
    (["", "running"], "running"),
])
def test_status_rule(spark, statuses, expected):
    msgs = [event(node={"unique_id": "m.x", "node_status": s}) for s in statuses]
    assert ops.fold_nodes(ops.dbt_events(lines(spark, msgs))).collect()[0]["status"] == expected


def test_result_fields_from_last_event_with_key(spark):
    first = event(msg="first", node={"unique_id": "m.x"}, data={"execution_time": 5})
    second = event(msg="second", node={"unique_id": "m.x", "node_started_at": "2026-01-01T00:00:00",
                                       "node_finished_at": "2026-01-01T00:00:02"}, data={"execution_time": None})
    node = ops.fold_nodes(ops.dbt_events(lines(spark, [first, second]))).collect()[0]
    assert node["message"] == "second" and node["execution_time"] is None
    assert node["duration_s"] == pytest.approx(2.0)


def test_error_table_levels_and_failed_nodes(spark):
    msgs = [event(level="info", node={"unique_id": "a", "node_status": "FAIL"}),
            event(level="info", node={"unique_id": "b", "node_status": "warn"}),
            event(level="warn", node={"unique_id": "c"}),
            event(level="ERROR", node={"unique_id": "d"})]
    errors = ops.error_events(ops.dbt_events(lines(spark, msgs))).collect()
    assert sorted(r["event_id"] for r in errors) == ["0", "2"]


def test_colour_codes_removed_without_escape_byte(spark):
    msg = event(msg="  6 of 43 WARN test x [32m[WARN in 20.84s][0m [5min budget]  ")
    got = ops.dbt_events(lines(spark, [msg])).collect()[0]["msg"]
    assert got == "6 of 43 WARN test x [WARN in 20.84s] in budget]"


def test_summary_version_and_command(spark):
    msgs = [event(name="MainReportVersion", data={"v": "1.8.3"}), event(name="MainReportArgs", msg="run args"),
            event(name="MainReportVersion", data={"version": "9.9"})]
    row = ops.run_summary(ops.dbt_events(lines(spark, msgs))).collect()[0]
    assert row["dbt_version"] == "1.8.3" and row["command"] == "run args" and row["total_events"] == 3


def test_repeated_lines_count_once(spark):
    df = lines(spark, [FAILED_TEST])
    assert ops.dbt_events(df.unionAll(df)).count() == 1


def test_slowest_ties_go_to_earlier_start(spark):
    a = event(node={"unique_id": "m.b", "node_started_at": "2026-01-01T00:00:01"}, data={"execution_time": 3})
    b = event(node={"unique_id": "m.a", "node_started_at": "2026-01-01T00:00:02"}, data={"execution_time": 3})
    top = ops.slowest_nodes(ops.fold_nodes(ops.dbt_events(lines(spark, [a, b]))), 1).collect()
    assert [r["unique_id"] for r in top] == ["m.b"]


def test_node_history_against_plain_python(spark):
    import datetime as dt

    rows = [("g", f"run-{i % 4}", f"m{i % 3}", "error" if i % 5 == 0 else "success",
             dt.datetime(2026, 1, 1) + dt.timedelta(minutes=i), float(i)) for i in range(30)]
    nodes = spark.createDataFrame(rows, "log_group string, log_stream string, unique_id string, status string, "
                                        "started_at timestamp, duration_s double")
    got = {r["unique_id"]: r for r in ops.node_history(nodes).collect()}
    for uid in {r[2] for r in rows}:
        mine = [r for r in rows if r[2] == uid]
        assert got[uid]["runs"] == len(mine)
        assert got[uid]["failed_runs"] == sum(r[3] == "error" for r in mine)
        assert got[uid]["max_duration_s"] == max(r[5] for r in mine)
        assert got[uid]["last_status"] == max(mine, key=lambda r: r[4])[3]
