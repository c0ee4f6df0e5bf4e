"""pluvio: incremental ingestion and data-quality analytics for time-series
observations, written as Spark DataFrame jobs.

The library lands paginated JSON API responses as a partitioned Parquet
observation table, keeps per-station missing-data statistics current by
folding only the batches above a stored watermark, audits those statistics
against a full recompute, and maintains the tables (compaction, version
retention, orphan sweeps).

Subpackages:

* ``functions``  - column expressions (flag splitting, ISO-8601 parsing, ...)
* ``sources``    - table schemas and readers, API page parsing and paging
* ``operators``  - DataFrame -> DataFrame operators (profiles, audits, ...)
* ``plans``      - multi-step jobs that read and write tables
* ``streaming``  - Structured Streaming versions of the continuous jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
