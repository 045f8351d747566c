"""A copy of the landing table for lookups by merchant, by time, or by both.

Merchants and times are each cut into ranges. The files follow a Z-shaped curve
through the grid of both, so each covers a few neighbouring merchants and a short
time. An index of what every file covers names the files that a lookup must read.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.functions.columns import ntz_to_micros
from paystream.sources.landing import FILE_ROWS, LANDING_COLUMNS, as_landing

#: A copy has at least so many files.
MIN_FILES = 64


def _curve(bits: int) -> Column:
    """The place on the curve: the bits of `_merchant` and `_time` in turn."""
    return F.expr(" | ".join(f"shiftleft(shiftright(_{name}, {i}) & 1L, {2 * i + shift})" for i in range(bits) for name, shift in (("merchant", 1), ("time", 0))))


def write_lookup_copy(payments: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write the rows below ``path/rows`` and the index of their files below ``path/index``."""
    rows = as_landing(payments)
    files = max(MIN_FILES, rows.count() // file_rows)
    bits = math.ceil(math.log2(files) / 2)
    # one row per merchant is put in order, not the payments
    merchants = rows.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("merchant_id")) - F.col("n"))
    us = ntz_to_micros(F.col("event_ts"))
    low, high, total = rows.agg(F.min(us), F.max(us), F.count(F.lit(1))).first()
    merchant = F.floor(F.col("before") * (1 << bits) / max(total, 1)).cast("long")
    time = F.coalesce(F.floor((us - F.lit(low)) * F.lit(float(1 << bits)) / ((high or 0) - (low or 0) + 1)), F.lit(0)).cast("long")
    placed = rows.join(merchants.select(F.col("merchant_id").alias("_id"), merchant.alias("_merchant")), F.col("merchant_id").eqNullSafe(F.col("_id")))
    curve = placed.withColumn("_time", time).withColumn("_place", _curve(bits))
    curve.repartitionByRange(files, "_place", "merchant_id", "event_ts").sortWithinPartitions("merchant_id", "event_ts").select(*LANDING_COLUMNS).write.parquet(f"{path}/rows")
    (rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(*[f(c).alias(f"{n}_{c}") for c in ("merchant_id", "event_ts") for n, f in (("min", F.min), ("max", F.max))]).write.parquet(f"{path}/index"))


def lookup(spark: SparkSession, path: str, merchant_id: str | None = None, from_ts: datetime | None = None, to_ts: datetime | None = None) -> tuple[DataFrame, int, int]:
    """Payments of a merchant with from_ts <= event_ts < to_ts, each condition optional.

    Also returns how many files the answer is read from, and how many there are.
    """
    index, wanted, matches = spark.read.parquet(f"{path}/index"), F.lit(True), F.lit(True)
    if merchant_id is not None:
        wanted &= F.lit(merchant_id).between(F.col("min_merchant_id"), F.col("max_merchant_id"))
        matches &= F.col("merchant_id") == merchant_id
    if from_ts is not None:
        wanted &= F.col("max_event_ts") >= F.lit(from_ts).cast("timestamp_ntz")
        matches &= F.col("event_ts") >= F.lit(from_ts).cast("timestamp_ntz")
    if to_ts is not None:
        wanted &= F.col("min_event_ts") < F.lit(to_ts).cast("timestamp_ntz")
        matches &= F.col("event_ts") < F.lit(to_ts).cast("timestamp_ntz")
    files = [r.file for r in index.where(wanted).select("file").collect()]
    schema = spark.read.parquet(f"{path}/rows").schema
    found = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return found.where(matches), len(files), index.count()
