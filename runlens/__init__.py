"""runlens: Spark jobs that turn data-platform operations telemetry into tables.

The package reads exported log streams (dbt runs, Spark driver and executor logs),
cluster metric samples, Spark event-log files and catalog metadata, and answers
questions such as which dbt model was slow or failed, what the cluster was doing at
the time, which errors keep coming back, and which tables still need their nested
epoch field migrated.  Everything is expressed with the DataFrame API so that
Catalyst plans the work and it scales with the cluster.

Layout:

* ``sources``    declared input schemas, table readers, log and event-log scans, CSV export
* ``functions``  column expressions shared by the jobs (text cleaning, levels, signals, formats)
* ``operators``  DataFrame -> DataFrame building blocks (dbt fold, metric roll-ups, ...)
* ``plans``      whole analyses over a table folder, one function per published result
* ``streaming``  Structured Streaming versions of the ingest and roll-up jobs
"""

__all__ = ["session"]
