"""The one-run analysis helpers agree with the all-run queries restricted to that run."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.plans import logs
from tests.compare import rows_of_spark


def _first(df, col):
    return df.select(col).orderBy(col).first()[0]


def test_log_analyze_of_one_session(spark, sf001):
    uuid = _first(logs.log_signal_counts(spark, sf001), "session_uuid")
    one = logs.analyze_session_logs(spark, sf001, session_uuid=uuid)
    pairs = {
        "jobs": logs.log_jobs(spark, sf001),
        "stages": logs.log_stages(spark, sf001),
        "signal_counts": logs.log_signal_counts(spark, sf001),
        "errors": logs.log_error_signatures(spark, sf001),
    }
    for key, whole in pairs.items():
        want = whole.where(F.col("session_uuid") == uuid)
        assert rows_of_spark(one[key].select(*want.columns)) == rows_of_spark(want), key


def test_log_analyze_of_a_time_window(spark, sf001):
    import datetime as dt

    whole = logs.analyze_session_logs(spark, sf001)["jobs"]
    times = [r[0] for r in whole.select("ts").orderBy("ts").collect()]
    start = times[len(times) // 3]
    end = start + dt.timedelta(hours=6)
    part = logs.analyze_session_logs(spark, sf001, start=start, end=end)["jobs"]
    want = whole.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    assert part.count() > 0
    assert rows_of_spark(part) == rows_of_spark(want.select(*part.columns))
