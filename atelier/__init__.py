"""Marketplace warehouse on Spark.

Four differently shaped order feeds are consolidated into one canonical order
record, upserted into a star schema (three type-1 dimensions and an order fact)
with stable surrogate ids, and summarised into an incrementally maintained
monthly customer report.

Subpackages:

* ``sources``   -- declared schemas, feed readers, table I/O and schema checks.
* ``functions`` -- column expressions shared by the jobs (lead time, money rounding,
  key text, null-safe comparison).
* ``operators`` -- DataFrame-to-DataFrame building blocks: consolidation, upserts,
  surrogate ids, the report aggregates, change detection, data-quality checks,
  sketches, identity resolution and learned estimates.
* ``plans``     -- end-to-end jobs over table locations (load, report, refresh,
  replays and restarts) and the named queries that run them over a data folder.
* ``streaming`` -- Structured Streaming versions of ingest, dedup, status counts and
  report refresh.
"""

__version__ = "0.1.0"
