"""How late payments land: the delay from event time to landing time.

The streaming jobs close windows with a 10-second event-time watermark and
leave out rows that land after it. This profile shows, per event hour, how
many payments land later than given delays, so the watermark delay can be
chosen from the data rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import ntz_to_micros

# Delays reported, in seconds: the streaming watermark delay, then 5 minutes
# and 1 hour.
DELAY_STEPS = (10, 300, 3600)


def ingest_delay_profile(payments: DataFrame, steps: tuple[int, ...] = DELAY_STEPS) -> DataFrame:
    """Per UTC event hour: payments, payments with a landing time, payments
    landing more than each delay after their event time, and the largest
    delay in seconds. One aggregate with a partial step, so a busy hour is
    combined on the map side before the shuffle."""
    delay_us = ntz_to_micros(F.col("ingested_at")) - ntz_to_micros(F.col("event_ts"))
    counts = [F.count_if(F.col("_delay") > F.lit(s * 1_000_000)).alias(f"late_{s}s") for s in steps]
    return (
        payments.select(F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("event_hour"), delay_us.alias("_delay"))
        .groupBy("event_hour")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count("_delay").alias("with_ingest_time"),
            *counts,
            (F.max("_delay") / F.lit(1e6)).alias("max_delay_seconds"),
        )
    )
