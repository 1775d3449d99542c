"""Log rules in Spark against the same rules in Python's regular expressions, on the sample tables."""

from __future__ import annotations

import re
from collections import defaultdict

from runlens.functions.text import SIGNAL_RULES
from runlens.operators import logs as ops
from runlens.plans.common import load
from runlens.sources import logs as src

LEVEL = re.compile(r"\b(ERROR|WARN|INFO)\b")
JOB = re.compile(r"Job (\d+) (finished|failed): (.*?),? took ([\d.]+) (s|ms)")
SIGNALS = [(name, re.compile(p, re.I)) for name, p in SIGNAL_RULES]


def python_lines(rows):
    seen, out = set(), []
    for r in rows:
        if r["event_id"] in seen or not r["log_group"].startswith("/etl/sessions/"):
            continue
        seen.add(r["event_id"])
        msg = (r["message"] or "").rstrip("\n")
        uuid = re.sub(r"-(driver|exec-[0-9]+)$", "", r["log_stream"])
        out.append((r, uuid, msg))
    return out


def test_levels_signals_and_signatures_match_python(spark, sf001):
    raw = load(spark, sf001, "log_lines")
    lines = python_lines([r.asDict() for r in raw.collect()])
    s = src.session_lines(raw)
    got_levels = {r["event_id"]: r["level"] for r in s.select("event_id", "level").collect()}
    want_levels = {}
    for r, _, msg in lines:
        m = LEVEL.search(msg)
        want_levels[r["event_id"]] = m.group(1) if m else None
    assert got_levels == want_levels

    want_signals = {}
    for r, _, msg in lines:
        for name, pattern in SIGNALS:
            if pattern.search(msg):
                want_signals[r["event_id"]] = name
                break
    got_signals = {r["event_id"]: r["signal"] for r in ops.signal_lines(s).collect()}
    assert got_signals == want_signals

    groups = defaultdict(int)
    for r, uuid, msg in lines:
        if want_levels[r["event_id"]] in ("ERROR", "WARN"):
            groups[(uuid, re.sub(r"\d+", "#", msg)[:300])] += 1
    got_groups = {(r["session_uuid"], r["signature"]): r["count"] for r in ops.error_signatures(ops.signature_lines(s)).collect()}
    assert got_groups == dict(groups)

    want_jobs = {}
    for r, _, msg in lines:
        m = JOB.search(msg)
        if m:
            want_jobs[r["event_id"]] = (int(m.group(1)), m.group(2), m.group(3)[:120])
    got_jobs = {r["event_id"]: (r["job"], r["outcome"], r["action"]) for r in ops.job_lines(s).collect()}
    assert got_jobs == want_jobs
