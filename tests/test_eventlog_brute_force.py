"""Stage and executor figures against a plain-Python pass over the event-log lines."""

from __future__ import annotations

import json
import re
import statistics
from collections import defaultdict

from runlens.operators import eventlog as ops
from runlens.plans.common import load
from runlens.sources import eventlog as src


def python_stages(rows):
    tasks = defaultdict(list)
    for r in rows:
        try:
            e = json.loads(r["value"])
        except ValueError:
            continue
        if not isinstance(e, dict) or e.get("Event") != "SparkListenerTaskEnd":
            continue
        app = re.search(r"eventlog_v2_([^/]+)", r["file_path"]).group(1)
        tasks[(app, e["Stage ID"], e["Stage Attempt ID"])].append(e)
    out = {}
    for key, evs in tasks.items():
        ok = [e["Task Metrics"]["Executor Run Time"] for e in evs
              if (e.get("Task End Reason") or {}).get("Reason") == "Success"]
        out[key] = (len(evs), len(evs) - len(ok), max(ok) if ok else None,
                    statistics.median(ok) if ok else None)
    return out


def test_stage_skew_matches_plain_python(spark, sf001):
    lines = load(spark, sf001, "eventlog_lines")
    want = python_stages([r.asDict() for r in lines.collect()])
    got = {(r["app_id"], r["stage_id"], r["attempt"]): (r["tasks"], r["failed_tasks"], r["max_task_ms"],
                                                       r["median_task_ms"])
           for r in ops.stage_skew(src.events(lines)).collect() if r["tasks"] > 0}
    assert got == want
