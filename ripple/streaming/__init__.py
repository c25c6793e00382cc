"""Structured Streaming versions of the reports.

Each ``start_*`` function reads a folder of arriving Parquet files as a stream,
applies the same column rules as the batch job and starts a query with a
checkpoint; each ``read_*`` function returns the table the query keeps.

* Reports that are *kept current* (per-date returns, the month report, the
  state report) use a streaming aggregation: Spark keeps the per-key running
  sums in its checkpointed state store, never the rows, and after every
  micro-batch the whole (calendar- or state-bounded) result is written as a
  snapshot (:mod:`ripple.sources.snapshots`), one row per key.
* The incident report is *appended*: each incident row leaves once, through
  the exactly-once Parquet file sink.

Static inputs on the other side of a join are reduced to a small table
(incident days, per-date returns, per-state counts) and checkpointed once, so
a micro-batch never rescans the static table.
"""
