"""The explanation store as a bucketed table.

Its files are cut by a hash of the alert's key, so a lookup of new alerts moves only
these to the files that can hold them; the store, which grows without end, stays
where it is. The table is kept in Spark's catalog, which has to outlive the session
if later jobs are to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystream.operators.alerts import ALERT_KEYS

#: Buckets of the store. Spark moves the store after all if there are fewer than a shuffle has partitions.
BUCKETS = 256


def append_bucketed(rows: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Add rows to the table, which is made at ``path`` if it doesn't exist; one file for each bucket."""
    (rows.repartition(buckets, *ALERT_KEYS).write.mode("append").format("parquet").option("path", path)
     .bucketBy(buckets, *ALERT_KEYS).sortBy(*ALERT_KEYS).saveAsTable(table))


def not_stored(alerts: DataFrame, table: str) -> DataFrame:
    """Alerts whose key the table doesn't hold. A null key is never held."""
    return alerts.join(alerts.sparkSession.table(table).select(*ALERT_KEYS).hint("merge"), ALERT_KEYS, "left_anti")
