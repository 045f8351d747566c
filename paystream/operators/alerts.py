"""Merchant alerts: summaries, the explanation store, budgets and the
dashboard reads.

The explanation store holds one explanation per (window_start,
merchant_id); the first stored one is final, so replays add nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALERT_KEYS = ["window_start", "merchant_id"]

ALERT_COLUMNS = [
    "window_start",
    "merchant_id",
    "txn_count",
    "declined_count",
    "z_count",
    "primary_signal",
    "recommended_action",
    "summary",
]

STORE_COLUMNS = [
    "window_start",
    "merchant_id",
    "primary_signal",
    "recommended_action",
    "txn_count",
    "declined_count",
    "summary",
    "explainer_version",
    "explained_at",
]

TEMPLATE_VERSION = "template"


def template_summary(signal: Column, merchant: Column, txn_count: Column, declined: Column) -> Column:
    """'{signal} at {merchant}: {n} payments, {d} declined'."""
    return F.concat(
        signal,
        F.lit(" at "),
        merchant,
        F.lit(": "),
        txn_count.cast("string"),
        F.lit(" payments, "),
        declined.cast("string"),
        F.lit(" declined"),
    )


def anomaly_explained(classified: DataFrame) -> DataFrame:
    """Each classified merchant window with the template summary."""
    summary = template_summary(F.col("primary_signal"), F.col("merchant_id"), F.col("txn_count"), F.col("declined_count"))
    return classified.select(*[c for c in ALERT_COLUMNS if c != "summary"], summary.alias("summary")).select(*ALERT_COLUMNS)


def _explained(alerts: DataFrame, chosen: Column, explainer: Callable[[dict], str], version: str) -> DataFrame:
    """Alerts with ``explainer_version``: the explainer's text where it was
    ``chosen`` and returned one, else the summary as it was."""

    def run(batches):
        for pdf in batches:
            texts, versions = [], []
            for alert in pdf.to_dict("records"):
                text = None
                if alert.pop("_chosen"):
                    try:
                        text = explainer(alert)
                    except Exception:
                        text = None
                done = isinstance(text, str) and text != ""
                texts.append(text if done else alert["summary"])
                versions.append(version if done else TEMPLATE_VERSION)
            yield pdf.drop(columns="_chosen").assign(summary=texts, explainer_version=versions)

    columns = alerts.select(*ALERT_COLUMNS)
    return alerts.select(*ALERT_COLUMNS, chosen.alias("_chosen")).mapInPandas(run, T.StructType(columns.schema.fields + [T.StructField("explainer_version", T.StringType())]))


def with_explainer(alerts: DataFrame, explainer: Callable[[dict], str]) -> DataFrame:
    """Replace the template summary with a caller's explainer, batch-wise.

    The explainer receives one alert as a dict and returns its text. It runs
    on the executors through ``mapInPandas``, over alerts only (already
    reduced to one row per merchant window), and may change only the
    summary. A failing call keeps the template text.
    """
    return _explained(alerts, F.lit(True), explainer, TEMPLATE_VERSION).select(*ALERT_COLUMNS)


def explained_within_budget(new_alerts: DataFrame, store: DataFrame, explainer: Callable[[dict], str], max_per_hour: int, version: str) -> DataFrame:
    """New alerts with their summary and, as ``explainer_version``, what wrote it.

    The explainer is called for the alerts that :func:`explanation_budget`
    admits and for no other. A call that fails uses up its place, and its alert
    keeps the template summary.
    """
    admitted = within_budget(new_alerts, store, max_per_hour)
    return _explained(new_alerts.join(admitted, ALERT_KEYS, "left"), F.coalesce("_take", F.lit(False)), explainer, version)


def stored_pairs(store: DataFrame) -> DataFrame:
    """Distinct (window_start, merchant_id) pairs present in the store."""
    return store.select(*ALERT_KEYS).distinct()


def unexplained(alerts: DataFrame, store: DataFrame) -> DataFrame:
    """Alerts whose pair has no stored explanation (left anti join).

    Spark picks a broadcast only when the measured store side is under the
    broadcast limit; otherwise both sides are shuffled on the pair.
    """
    return alerts.join(store.select(*ALERT_KEYS), ALERT_KEYS, "left_anti")


def store_rows(alerts: DataFrame, version: str, explained_at: datetime) -> DataFrame:
    """Alerts shaped as explanation-store rows."""
    return alerts.select(
        "window_start",
        "merchant_id",
        "primary_signal",
        "recommended_action",
        "txn_count",
        "declined_count",
        "summary",
        F.lit(version).cast("string").alias("explainer_version"),
        F.lit(explained_at).cast("timestamp_ntz").alias("explained_at"),
    )


def within_budget(new_alerts: DataFrame, store: DataFrame, max_per_hour: int) -> DataFrame:
    """Keys of the new alerts that the costly explainer may describe, each
    with ``_take`` = true.

    Only the first ``max_per_hour`` new alerts of an hour can take the
    explainer, so the ranking is a per-hour top-k: Spark limits each hour
    within every partition before the shuffle, and a burst hour never
    reaches one task whole.
    """
    hour = F.date_trunc("hour", F.col("window_start")).cast("timestamp_ntz")
    used = stored_pairs(store).groupBy(hour.alias("_hour")).agg(F.count(F.lit(1)).alias("_used"))
    rank = F.row_number().over(Window.partitionBy("_hour").orderBy("window_start", "merchant_id"))
    top = (
        new_alerts.select("window_start", "merchant_id", hour.alias("_hour"))
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= F.lit(max_per_hour))
    )
    return (
        top.join(used, "_hour", "left")
        .where(F.coalesce(F.col("_used"), F.lit(0)) + F.col("_rank") <= F.lit(max_per_hour))
        .select(*ALERT_KEYS, F.lit(True).alias("_take"))
    )


def explanation_budget(new_alerts: DataFrame, store: DataFrame, max_per_hour: int, version: str) -> DataFrame:
    """Decide which new alerts get the costly explainer.

    Within each clock hour of ``window_start`` the budget starts with the
    pairs already stored for that hour; new alerts then take the explainer
    in (window_start, merchant_id) order while the hour's count stays below
    ``max_per_hour``. The others use the template.
    :func:`explained_within_budget` calls the explainer by this decision.
    """
    take = F.coalesce(F.col("_take"), F.lit(False))
    return new_alerts.select(*ALERT_KEYS).join(within_budget(new_alerts, store, max_per_hour), ALERT_KEYS, "left").select(
        "window_start",
        "merchant_id",
        take.alias("used_explainer"),
        F.when(take, F.lit(version)).otherwise(F.lit(TEMPLATE_VERSION)).alias("explainer_version"),
    )


def first_stored(store: DataFrame) -> DataFrame:
    """The first stored row per (window_start, merchant_id).

    Earliest ``explained_at`` wins (NULL counts as latest), then the smallest
    (primary_signal, summary, explainer_version) with NULLs last; identical
    rows collapse. ``min_by`` over a sort key is a partial aggregate, so no
    pair is ever sorted as a whole.
    """
    def last_if_null(c: str) -> list[Column]:
        return [F.col(c).isNull(), F.col(c)]

    key = F.struct(
        *last_if_null("explained_at"),
        *last_if_null("primary_signal"),
        *last_if_null("summary"),
        *last_if_null("explainer_version"),
        *last_if_null("recommended_action"),
        *last_if_null("txn_count"),
        *last_if_null("declined_count"),
    )
    rest = [c for c in STORE_COLUMNS if c not in ALERT_KEYS]
    return (
        store.groupBy(*ALERT_KEYS)
        .agg(F.min_by(F.struct(*rest), key).alias("r"))
        .select(*ALERT_KEYS, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def latest_alerts(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` alerts with the latest window_start, ties by merchant_id."""
    return alerts.orderBy(F.col("window_start").desc(), F.col("merchant_id").asc()).limit(n).select(
        "window_start", "merchant_id", "txn_count", "z_count", "primary_signal", "summary", "recommended_action"
    )


def latest_geo_alerts(hops: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest flagged hops, ties by event_id then the other columns."""
    rest = [c for c in hops.columns if c not in ("event_ts", "event_id")]
    return hops.orderBy(F.col("event_ts").desc(), F.col("event_id").asc(), *[F.col(c).asc_nulls_first() for c in rest]).limit(n)


def recent_alert_count(alerts: DataFrame, as_of: datetime, minutes: int = 5) -> DataFrame:
    """Alerts whose window started strictly after ``as_of - minutes``; one
    row, 0 when none."""
    since = F.timestamp_add("MINUTE", F.lit(-minutes), F.lit(as_of).cast("timestamp_ntz"))
    return alerts.where(F.col("window_start") > since).agg(F.count(F.lit(1)).alias("alert_count"))


def geo_alerts(hops: DataFrame) -> DataFrame:
    """One alert row per flagged payment: its first flagged hop in
    (event_ts, prev_event_ts, ...) order, with the step-up action."""
    cols = [c for c in hops.columns if c != "event_id"]
    key = F.struct(*[F.col(c) for c in ["event_ts", "prev_event_ts", "prev_city", "distance_km", "speed_kmh", "user_id", "merchant_id", "city"]])
    return (
        hops.groupBy("event_id")
        .agg(F.min_by(F.struct(*cols), key).alias("r"))
        .select("event_id", *[F.col(f"r.{c}").alias(c) for c in cols])
        .select(*hops.columns, F.lit("step_up_auth").alias("recommended_action"))
    )
