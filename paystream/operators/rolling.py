"""Amount thresholds from stored hourly summaries.

A summary holds the number of a merchant's payments of an hour in one currency and
a quantile sketch of their amounts. Sketches merge, so the thresholds of an hour
come from the summaries of the hours before it, without reading a payment again. A
payment that lands late only changes the summary of its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: with 99% confidence a quantile's rank is off by less than 0.5%.
SKETCH_SIZE = 1000


def hourly_amounts(payments: DataFrame) -> DataFrame:
    """``merchant_id, currency, hour_start, rows, amounts``: one summary per pair and hour."""
    hour = F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour_start")
    return payments.select("merchant_id", "currency", hour, F.col("amount").cast("double").alias("amount")).groupBy("merchant_id", "currency", "hour_start").agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double("amount", F.lit(SKETCH_SIZE)).alias("amounts"))


def _before(summaries: DataFrame, keys: list[str], hours: int) -> DataFrame:
    """The merged summaries of the hours before each hour."""
    later = F.explode(F.sequence(F.lit(1), F.lit(hours)))
    return (summaries.select(*keys, "hour_start", "rows", "amounts", later.alias("ahead"))
            .withColumn("hour_start", F.timestamp_add("HOUR", F.col("ahead"), F.col("hour_start")))
            .groupBy(*keys, "hour_start").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("amounts", F.lit(SKETCH_SIZE)).alias("amounts")))


def rolling_thresholds(summaries: DataFrame, percent: int = 99, hours: int = 12, min_rows: int = 20) -> DataFrame:
    """The amount threshold of each merchant, currency and hour with payments.

    It is the percentile of the pair's amounts in the ``hours`` before. With fewer
    than ``min_rows`` of them it is that of the whole currency, and null if that
    has none either. ``basis`` says which was used.
    """
    pair = ["merchant_id", "currency", "hour_start"]
    hourly = summaries.groupBy("currency", "hour_start").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("amounts", F.lit(SKETCH_SIZE)).alias("amounts"))
    everyone = _before(hourly, ["currency"], hours).select("currency", "hour_start", F.kll_sketch_get_quantile_double("amounts", F.lit(percent / 100)).alias("usual"))
    own = _before(summaries, pair[:2], hours).join(summaries.select(*pair), pair, "left_semi")
    rows = F.coalesce("rows", F.lit(0).cast("long"))
    enough = rows >= min_rows
    return (summaries.select(*pair).join(own, pair, "left").join(everyone, ["currency", "hour_start"], "left")
            .select(*pair, rows.alias("rows"), F.when(enough, F.kll_sketch_get_quantile_double("amounts", F.lit(percent / 100))).otherwise(F.col("usual")).alias("threshold"),
                    F.when(enough, "merchant").when(F.col("usual").isNotNull(), "currency").alias("basis")))
