"""A feature table of merchant minutes that late payments correct.

The table keeps no watermark: a payment counts in the minute it belongs to,
however late it lands. Every micro-batch is reduced to partial sums per merchant
minute, kept as *changes* under the hour and the batch that they belong to. The
hours that a batch touches are then summed anew from their changes, and their
part of the table is replaced. Both writes replace what an earlier attempt of the
same batch wrote, so a batch that runs again changes nothing, and the cost of a
batch depends on the hours it touches, not on the age of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paystream.functions.columns import safe_rate, window_start_ntz
from paystream.streaming.batches import BATCH, start_query

#: How long after the end of its minute a payment counts as late.
LATE_AFTER = "10 seconds"

_SUMS = ["txn_count", "declined_count", "total_amount", "late_count"]
_SUM_TYPES = "txn_count bigint, declined_count bigint, total_amount decimal(22,2), late_count bigint"
_CHANGES = f"merchant_id string, window_start timestamp_ntz, {_SUM_TYPES}, hour string, {BATCH} bigint"
_TABLE = f"merchant_id string, window_start timestamp_ntz, {_SUM_TYPES}, decline_rate double, hour string"


def _hour(window_start: Column) -> Column:
    return F.coalesce(F.date_format(window_start, "yyyyMMddHH"), F.lit("unknown"))


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write the rows, replacing only the partitions that they fall into."""
    rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


class CorrectedWindows:
    """The feature table below ``root``, with its changes and its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def fold(self, payments: DataFrame, batch_id: int) -> None:
        """Fold one batch of payments into the table."""
        start = window_start_ntz(F.col("event_ts"), 60)
        in_time = F.col("ingested_at") <= start + F.expr(f"INTERVAL 1 MINUTE + INTERVAL {LATE_AFTER}")
        changes = (
            payments.select("merchant_id", start.alias("window_start"), "amount", (F.col("status") == "DECLINED").alias("declined"), in_time.alias("in_time"))
            .groupBy("merchant_id", "window_start")
            .agg(
                F.count(F.lit(1)).alias("txn_count"),
                F.count_if("declined").alias("declined_count"),
                F.sum("amount").alias("total_amount"),
                F.count_if(~F.coalesce("in_time", F.lit(False))).alias("late_count"),
            )
        )
        hours = [r.hour for r in payments.select(_hour(start).alias("hour")).distinct().collect()]
        if not hours:
            return
        _replace(changes.withColumns({"hour": _hour(F.col("window_start")), BATCH: F.lit(batch_id)}), f"{self.root}/changes", "hour", BATCH)
        every = self.spark.read.schema(_CHANGES).option("basePath", f"{self.root}/changes").parquet(*[f"{self.root}/changes/hour={h}" for h in hours])
        table = every.groupBy("merchant_id", "window_start", "hour").agg(*[F.sum(c).cast(every.schema[c].dataType).alias(c) for c in _SUMS])
        _replace(table.withColumn("decline_rate", safe_rate(F.col("declined_count"), F.col("txn_count"))), f"{self.root}/table", "hour")

    def start(self, payments: DataFrame, every: str | None = None) -> StreamingQuery:
        """Keep the table right from a stream of landed payments."""
        return start_query(payments.writeStream.foreachBatch(self.fold), f"{self.root}/checkpoint", every)

    def read(self) -> DataFrame:
        """One row per merchant minute; ``late_count`` payments of it landed late."""
        return self.spark.read.schema(_TABLE).parquet(f"{self.root}/table").select(
            "merchant_id", "window_start", "txn_count", "declined_count", "decline_rate", "total_amount", "late_count")
