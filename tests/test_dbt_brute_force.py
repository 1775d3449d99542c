"""The node fold and run summary against a plain-Python fold over the smallest tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from runlens.operators import dbt as ops
from runlens.plans.common import load

TERMINAL = {"success", "error", "fail", "skipped", "pass", "warn"}
COLOUR = re.compile(r"\x1b\[[0-9;]*m|\[\d+m")


def clean(msg):
    return COLOUR.sub("", msg or "").strip()


def parse_ts(text):
    if not text:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def python_fold(rows):
    seen, events = set(), []
    for r in sorted(rows, key=lambda r: (r["event_time_ms"], r["seq"], r["event_id"])):
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        try:
            rec = json.loads(r["message"])
        except (TypeError, ValueError):
            continue
        if isinstance(rec, dict) and "info" in rec:
            events.append((r, rec))
    nodes = {}
    for r, rec in events:
        data = rec.get("data") if isinstance(rec.get("data"), dict) else {}
        ni = data.get("node_info") if isinstance(data.get("node_info"), dict) else {}
        uid = ni.get("unique_id") or ni.get("node_name")
        if not uid:
            continue
        n = nodes.setdefault((r["log_stream"], uid), {"node_name": None, "status": None, "start": None,
                                                      "finish": None, "exec": None, "has_exec": False})
        n["node_name"] = ni.get("node_name") or n["node_name"]
        if ni.get("node_started_at"):
            n["start"] = min(filter(None, [n["start"], ni["node_started_at"]]))
        if ni.get("node_finished_at"):
            n["finish"] = max(filter(None, [n["finish"], ni["node_finished_at"]]))
        st = (ni.get("node_status") or "").lower()
        if st and st != "none" and (st in TERMINAL or (n["status"] or "") not in TERMINAL):
            n["status"] = st
        if "execution_time" in data:
            n["exec"], n["has_exec"] = data["execution_time"], True
    out = {}
    for key, n in nodes.items():
        start, finish = parse_ts(n["start"]), parse_ts(n["finish"])
        span = (finish - start).total_seconds() if start and finish else None
        out[key] = (n["node_name"], n["status"] or "unknown", start, finish,
                    n["exec"] if n["exec"] is not None else span)
    return out


def test_fold_matches_plain_python(spark, sf0001):
    lines = load(spark, sf0001, "log_lines").where("log_group = '/orchestration/dbt/runs'")
    want = python_fold([r.asDict() for r in lines.collect()])
    got = {(r["log_stream"], r["unique_id"]): (r["node_name"], r["status"], r["started_at"], r["finished_at"],
                                               r["duration_s"])
           for r in ops.fold_nodes(ops.dbt_events(lines)).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        g = got[key]
        assert g[:4] == value[:4], key
        assert (g[4] is None and value[4] is None) or g[4] == pytest.approx(value[4]), key
