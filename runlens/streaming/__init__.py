"""Structured Streaming jobs: clean line ingest, live dbt status counts, per-minute metric roll-ups.

Each job reads its source as a stream with a declared schema, keeps its state in
the checkpoint folder it is given, and writes through ``foreachBatch`` with
idempotent upserts, so a restart that replays a micro-batch changes nothing.
"""
