"""Merchants whose payments fail slowly or stop, which single minutes don't show."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import micros_to_ntz, ntz_to_micros, ntz_to_seconds


def decline_drift(windows: DataFrame, normal: float = 0.04, raised: float = 0.08, false_alarms: float = 0.001) -> DataFrame:
    """Alarm when a merchant's decline rate creeps up from ``normal`` to ``raised``.

    A cumulative sum adds, minute by minute, how much better the raised rate
    explains the payments than the normal one, and never falls below 0. It alarms
    at ``-ln(false_alarms)`` and starts anew: at the normal rate, at most that share
    of its rises from 0 ends in an alarm. Merchants are followed on their own, by
    minutes with payments, so later minutes never change earlier alarms.
    """
    declined, passed, limit = math.log(raised / normal), math.log((1 - raised) / (1 - normal)), -math.log(false_alarms)

    def follow(minutes: pd.DataFrame) -> pd.DataFrame:
        minutes = minutes.sort_values("us")
        score, start, count, bad, alarms = 0.0, None, 0, 0, []
        for us, n, d in zip(minutes["us"].tolist(), minutes["txn_count"].tolist(), minutes["declined_count"].tolist()):
            if score == 0:
                start, count, bad = us, 0, 0
            score, count, bad = max(0.0, score + d * declined + (n - d) * passed), count + n, bad + d
            if score >= limit:
                alarms.append((minutes["merchant_id"].iloc[0], us, start, count, bad, score))
                score = 0.0
        return pd.DataFrame(alarms, columns=["merchant_id", "us", "start", "txn_count", "declined_count", "score"])

    # a merchant without a declined payment never alarms
    some = windows.groupBy("merchant_id").agg(F.sum("declined_count").alias("declines")).where(F.col("declines") * declined >= limit).select("merchant_id")
    minutes = windows.join(some, "merchant_id", "left_semi").select("merchant_id", ntz_to_micros(F.col("window_start")).alias("us"), "txn_count", "declined_count")
    alarms = minutes.groupBy("merchant_id").applyInPandas(follow, "merchant_id string, us long, start long, txn_count long, declined_count long, score double")
    return alarms.select("merchant_id", micros_to_ntz(F.col("us")).alias("window_start"), micros_to_ntz(F.col("start")).alias("drift_start"), "txn_count", "declined_count", "score")


def merchant_outages(windows: DataFrame, min_minutes: int = 5, min_missed: float = 10.0) -> DataFrame:
    """Silences of merchants in which many payments were due.

    A silence lasts from a minute with payments to the merchant's next one, or to
    the latest minute of any merchant. As many payments are missed as the hour
    before had in that time, for an hour at most. ``silent_until`` is null while a
    silence lasts.
    """
    at = ntz_to_seconds(F.col("window_start"))
    by_merchant = Window.partitionBy("merchant_id").orderBy("at")
    minutes = windows.select("merchant_id", at.alias("at"), "txn_count").select(
        "*", F.lead("at").over(by_merchant).alias("next"), F.sum("txn_count").over(by_merchant.rangeBetween(-59 * 60, 0)).alias("hour_count"))
    latest = windows.agg(F.max(at)).first()[0]
    silent = F.floor((F.coalesce("next", F.lit(latest).cast("long") + 60) - F.col("at")) / 60) - 1
    missed = F.col("hour_count") * F.least("silent_minutes", F.lit(60)) / 60
    return (minutes.withColumn("silent_minutes", silent.cast("long")).withColumn("expected_missed", missed.cast("double"))
            .where((F.col("silent_minutes") >= min_minutes) & (F.col("expected_missed") >= min_missed))
            .select("merchant_id", micros_to_ntz((F.col("at") + 60) * 1_000_000).alias("silent_from"), micros_to_ntz(F.col("next") * 1_000_000).alias("silent_until"),
                    "silent_minutes", "hour_count", "expected_missed"))


def compromised_merchants(payments: DataFrame, reason_code: F.Column) -> DataFrame:
    """How much more often than usual each merchant was visited before fraud.

    A victim is a user with a declined payment whose ``reason_code`` is suspected
    fraud; only visits before the first of these count. ``lift`` compares the
    merchant's share of victims with that of all merchants together.
    """
    suspected = (F.col("status") == "DECLINED") & (reason_code == "fraud_suspected")
    visits = payments.groupBy("merchant_id", "user_id").agg(F.min("event_ts").alias("first_visit"), F.min(F.when(suspected, F.col("event_ts"))).alias("fraud"))
    fraud = visits.groupBy("user_id").agg(F.min("fraud").alias("fraud_time")).where("fraud_time IS NOT NULL")
    counts = (visits.join(fraud, "user_id", "left").groupBy("merchant_id")
              .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("first_visit") < F.col("fraud_time")).alias("victims")))
    total = counts.agg(F.sum("victims").alias("v"), F.sum("customers").alias("c"))
    lift = F.when(F.col("v") > 0, (F.col("victims") / F.col("customers")) / F.try_divide(F.col("v").cast("double"), F.col("c").cast("double")))
    return counts.join(F.broadcast(total)).select("merchant_id", "customers", "victims", lift.alias("lift"))
