"""Which prompt was in force when an explanation was written, and how long that took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import ntz_to_micros, ntz_to_seconds


def prompt_register(snapshots: DataFrame) -> DataFrame:
    """``prompt_name, prompt_since, prompt_until``: when each prompt was in force.

    A snapshot (``prompt_name, prompt_since``) holds until the next one. Of several
    at the same time, the one with the greatest name counts. Snapshots are put in
    order within their hour; across hours, only the first one of each is.
    """
    hour = F.floor(ntz_to_seconds(F.col("prompt_since")) / 3600)
    each = snapshots.where("prompt_since IS NOT NULL").groupBy("prompt_since").agg(F.max("prompt_name").alias("prompt_name")).withColumn("hour", hour)
    next_hour = each.groupBy("hour").agg(F.min("prompt_since").alias("first")).select("hour", F.lead("first").over(Window.orderBy("hour")).alias("next"))
    following = F.lead("prompt_since").over(Window.partitionBy("hour").orderBy("prompt_since"))
    return each.join(next_hour, "hour").select("prompt_name", "prompt_since", F.coalesce(following, F.col("next")).alias("prompt_until"))


def with_prompts(explanations: DataFrame, register: DataFrame) -> DataFrame:
    """Add the prompt in force at ``explained_at``, or nulls before the first one.

    Both sides meet on the hours that a prompt was in force, so neither is compared
    with all of the other.
    """
    def hour(column: F.Column) -> F.Column:
        return F.floor(ntz_to_seconds(column) / 3600)

    last = explanations.agg(F.max("explained_at").alias("last"))
    until = F.greatest("prompt_since", F.coalesce("prompt_until", "last"))
    hours = register.join(F.broadcast(last)).select("prompt_name", "prompt_since", "prompt_until", F.explode(F.sequence(hour(F.col("prompt_since")), hour(until))).alias("_hour"))
    at = F.col("explained_at")
    held = (hour(at) == F.col("_hour")) & (F.col("prompt_since") <= at) & (F.col("prompt_until").isNull() | (at < F.col("prompt_until")))
    return explanations.join(hours, held, "left").select(*[explanations[c] for c in explanations.columns], "prompt_name", "prompt_since")


def alert_latency(stored: DataFrame, target_seconds: float = 90.0) -> DataFrame:
    """Per hour, how long alerts took from the start of their minute to the stored explanation."""
    delay = (ntz_to_micros(F.col("explained_at")) - ntz_to_micros(F.col("window_start"))) / 1e6
    return (stored.select(F.date_trunc("hour", "window_start").cast("timestamp_ntz").alias("hour_start"), delay.alias("delay")).groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("delay") < target_seconds).alias("within_target"),
                 F.median("delay").alias("median_seconds"), F.max("delay").alias("max_seconds")))
