"""ridelens: PySpark analytics for taxi ride, payment and licence records.

Every job is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans joins and aggregations for the cluster it runs on.
"""

__all__ = ["schemas", "session"]
