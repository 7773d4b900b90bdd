"""changeflow: change-data-capture ingestion on stock PySpark.

A landed message topic is decoded against a schema table, transformed,
deduplicated to the latest change per key and appended or upserted into
partitioned Parquet tables, with history, compaction and vacuum as ordinary
Spark jobs.
"""

from changeflow.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
