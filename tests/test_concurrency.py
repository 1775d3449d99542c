"""Solo time and parallelism of intervals against a count at every point."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from runlens.operators.concurrency import solo_time, sweep

START = dt.datetime(2026, 3, 2)
COLUMNS = "stream string, name string, started_at timestamp, finished_at timestamp"


def at(second):
    return None if second is None else START + dt.timedelta(seconds=second)


def plain(rows):
    found = {}
    timed = [(s, n, a, b) for s, n, a, b in rows if a is not None and b is not None and b > a]
    for stream, name, a, b in timed:
        beside = [(c, d) for s, _, c, d in timed if s == stream]
        points = sorted({p for i in beside for p in i if a <= p <= b})
        running = [sum(c <= p < d for c, d in beside) for p in points[:-1]]
        alone = sum(q - p for p, q, n in zip(points, points[1:], running) if n == 1)
        found[stream, name] = (float(b - a), float(alone), max(running))
    return found


def check(spark, rows, block_seconds):
    table = spark.createDataFrame([(s, n, at(a), at(b)) for s, n, a, b in rows], COLUMNS)
    found = solo_time(table, sweep(table, ["stream"], block_seconds), ["stream"], "name").collect()
    assert {(r.stream, r.name): (r.running_s, r.solo_s, r.max_parallel) for r in found} == plain(rows)
    assert len(found) == len(plain(rows))


def test_touching_equal_and_missing_times(spark):
    rows = [("a", "first", 0, 10), ("a", "touches", 10, 20), ("a", "same 1", 30, 40), ("a", "same 2", 30, 40), ("a", "inside", 12, 14),
            ("a", "empty", 5, 5), ("a", "reversed", 9, 3), ("a", "no end", 1, None), ("a", "no start", None, 4), ("b", "other", 0, 100)]
    check(spark, rows, 900)


@pytest.mark.parametrize("block_seconds", [7, 900])
def test_busy_stream(spark, block_seconds):
    rng = random.Random(block_seconds)
    rows = [("busy", str(i), s := rng.randrange(600), s + rng.choice([1, 5, 40, 300])) for i in range(600)]
    rows += [("quiet", str(i), 50 * i, 50 * i + rng.randrange(1, 60)) for i in range(40)]
    check(spark, rows, block_seconds)
