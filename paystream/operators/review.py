"""Reviews of merchant alerts: the payments behind them, incidents, an audit of
the stored explanations, a backtest of the signals, and two baselines that the
merchant signals lack (a user's own spending, and a region's merchants)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import decline_reason_code, ntz_to_micros, ntz_to_seconds, window_start_ntz
from paystream.operators import alerts as A
from paystream.operators import merchant as M
from paystream.operators import regional as R

EVIDENCE_COLUMNS = ["window_start", "merchant_id", "primary_signal", "event_id", "event_ts", "user_id", "amount", "currency", "status"]


def alert_evidence(classified: DataFrame, payments: DataFrame, outliers: DataFrame, hops: DataFrame) -> DataFrame:
    """The payments that raised each alert, by its primary signal.

    Volume and value spikes rest on every payment of the merchant minute,
    decline spikes on its declined ones, outliers on those above their
    threshold, and impossible travel on the later payment of each flagged hop.
    Repeated rows count as they do in the alert. ``outliers`` and ``hops`` are
    those that the alerts were classified by, with the columns of evidence.
    """
    minute = window_start_ntz(F.col("event_ts"), 60).alias("window_start")

    def behind(rows: DataFrame, *signals: str) -> DataFrame:
        alerts = classified.where(F.col("primary_signal").isin(*signals)).select(*M.MERCHANT_KEYS, "primary_signal")
        return rows.select("merchant_id", minute, *EVIDENCE_COLUMNS[3:]).join(alerts, M.MERCHANT_KEYS).select(*EVIDENCE_COLUMNS)

    raised = (F.col("primary_signal") != F.lit("decline_spike")) | (F.col("status") == F.lit("DECLINED"))
    return (
        behind(payments, "volume_spike", "value_spike", "decline_spike").where(raised)
        .union(behind(outliers, "amount_outlier"))
        .union(behind(hops, "geo_velocity"))
    )


def alert_incidents(alerts: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Successive alert minutes of a merchant merged into incidents.

    An alert at most ``gap_minutes`` after the merchant's alert before it
    belongs to the same incident. The incident takes the first signal in the
    order of the classification, with its action.
    """
    by_time = Window.partitionBy("merchant_id").orderBy("window_start")
    start = ntz_to_seconds(F.col("window_start"))
    opens = F.coalesce(start - F.lag(start).over(by_time) > F.lit(60 * gap_minutes), F.lit(True))
    order = F.array_position(F.array(*[F.lit(s) for s, _ in M.SIGNAL_RULES]), F.col("primary_signal"))
    numbered = alerts.withColumn("_opens", opens).withColumn("_incident", F.count_if("_opens").over(by_time))
    return (
        numbered.groupBy("merchant_id", "_incident")
        .agg(
            F.min("window_start").alias("incident_start"),
            F.timestamp_add("MINUTE", F.lit(1), F.max("window_start")).alias("incident_end"),
            F.count(F.lit(1)).alias("alert_minutes"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("declined_count").alias("declined_count"),
            F.max("z_count").alias("peak_z_count"),
            F.min(F.struct(order.alias("order"), "primary_signal", "recommended_action")).alias("_first"),
        )
        .select("merchant_id", "incident_start", "incident_end", "alert_minutes", "txn_count", "declined_count", "peak_z_count",
                "_first.primary_signal", "_first.recommended_action")
    )


def alert_audit(alerts: DataFrame, store: DataFrame, windows: DataFrame) -> DataFrame:
    """Recomputed alerts beside the stored ones.

    ``outcome`` is missing (not stored), withdrawn (no longer an alert),
    changed (another signal, action or count) or confirmed. Counts without the
    prefix are those of the merchant minute, 0 when it has no payments.
    """
    stored = A.first_stored(store).select(
        *A.ALERT_KEYS, F.lit(True).alias("_stored"), F.col("primary_signal").alias("stored_signal"), F.col("recommended_action").alias("stored_action"),
        F.col("txn_count").alias("stored_txn_count"), F.col("declined_count").alias("stored_declined_count"))
    found = alerts.select(*A.ALERT_KEYS, F.lit(True).alias("_found"), F.col("primary_signal").alias("signal"), F.col("recommended_action").alias("action"))
    counts = windows.select(*A.ALERT_KEYS, "txn_count", "declined_count")
    both = found.join(stored, A.ALERT_KEYS, "full").join(counts, A.ALERT_KEYS, "left").fillna(0, ["txn_count", "declined_count"])
    pairs = [("stored_signal", "signal"), ("stored_action", "action"), ("stored_txn_count", "txn_count"), ("stored_declined_count", "declined_count")]
    same = F.lit(True)
    for a, b in pairs:
        same = same & F.col(a).eqNullSafe(F.col(b))
    outcome = F.when(F.col("_stored").isNull(), "missing").when(F.col("_found").isNull(), "withdrawn").when(same, "confirmed").otherwise("changed")
    return both.select(*A.ALERT_KEYS, outcome.alias("outcome"), *[c for pair in pairs for c in pair])


#: Signal, the measure it tests, the fewest payments it needs, and the thresholds to try.
BACKTESTS = [
    ("volume_spike", "z_count", 10, (2.0, 3.0, 4.0, 5.0)),
    ("value_spike", "z_amount", 10, (2.0, 3.0, 4.0, 5.0)),
    ("decline_spike", "decline_rate", 5, (0.1, 0.25, 0.5)),
    ("geo_velocity", "geo_hops", 0, (1.0,)),
    ("amount_outlier", "outliers", 0, (1.0,)),
]


def signal_backtest(vector: DataFrame, payments: DataFrame) -> DataFrame:
    """How well each signal alone finds minutes with suspected fraud.

    A merchant minute is fraudulent if the issuer declined one of its payments
    for suspected fraud. All signals and thresholds are counted in one pass.
    """
    fraud = payments.where((F.col("status") == F.lit("DECLINED")) & (decline_reason_code(F.col("decline_reason")) == F.lit("fraud_suspected"))).select(
        "merchant_id", window_start_ntz(F.col("event_ts"), 60).alias("window_start"), F.lit(True).alias("_fraud")).distinct()
    bad = F.coalesce("_fraud", F.lit(False))
    tests = []
    for signal, measure, least, thresholds in BACKTESTS:
        for threshold in thresholds:
            hit = F.coalesce((F.col(measure) >= F.lit(threshold)) & (F.col("txn_count") >= F.lit(least)), F.lit(False))
            tests.append(F.struct(F.lit(signal).alias("signal"), F.lit(threshold).alias("threshold"), F.count_if(hit).alias("flagged"),
                                  F.count_if(hit & bad).alias("hits"), F.count_if(~hit & bad).alias("missed")))
    counted = vector.join(fraud, M.MERCHANT_KEYS, "left").agg(F.array(*tests).alias("tests")).select(F.inline("tests"))
    return counted.select("*", F.try_divide("hits", "flagged").alias("precision"), F.try_divide(F.col("hits"), F.col("hits") + F.col("missed")).alias("recall"))


def user_spend_anomalies(payments: DataFrame, min_history: int = 5, threshold: float = 3.0) -> DataFrame:
    """Payments far above what the same user paid before in the same currency.

    The history is every strictly earlier payment. It is summed exactly, per
    minute first and then over the minutes, so a very active user's rows are
    spread over many tasks. The deviation counts as at least one currency unit.
    """
    cents = (F.col("amount") * 100).cast("decimal(38,0)")
    rows = payments.select("event_id", "user_id", "merchant_id", "event_ts", "currency", "amount",
                           F.date_trunc("minute", "event_ts").alias("_minute"), ntz_to_micros(F.col("event_ts")).alias("_us"))
    keys = ["user_id", "currency"]
    sums = {"n": F.count(F.lit(1)), "s": F.sum(cents), "q": F.sum(cents * cents)}
    earlier = Window.partitionBy(*keys).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy(*keys, "_minute").agg(*[c.alias(k) for k, c in sums.items()]).select(*keys, "_minute", *[F.sum(k).over(earlier).alias(f"_{k}0") for k in sums])
    before = Window.partitionBy(*keys, "_minute").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    known = rows.select("*", *[c.over(before).alias(f"_{k}1") for k, c in sums.items()]).join(minutes, [*keys, "_minute"])

    def total(k: str) -> Column:
        return (F.coalesce(f"_{k}0", F.lit(0)) + F.coalesce(f"_{k}1", F.lit(0))).cast("decimal(38,0)")

    n, s = F.col("history_count").cast("double"), F.col("_s")
    spread = F.sqrt(F.greatest((F.col("history_count").cast("decimal(38,0)") * F.col("_q") - s * s).cast("double"), F.lit(0.0)) / (n * (n - 1))) / 100
    return (
        known.select("*", total("n").cast("bigint").alias("history_count"), total("s").alias("_s"), total("q").alias("_q"))
        .where(F.col("history_count") >= F.lit(min_history))
        .withColumn("usual_amount", s.cast("double") / (n * 100))
        .withColumn("z_amount", (F.col("amount").cast("double") - F.col("usual_amount")) / F.greatest(spread, F.lit(1.0)))
        .where(F.col("z_amount") >= F.lit(threshold))
        .select("event_id", "user_id", "merchant_id", "event_ts", "currency", "amount", "history_count", "usual_amount", "z_amount")
    )


def regional_anomaly_drivers(payments: DataFrame, top: int = 5) -> DataFrame:
    """The merchants that moved each anomalous regional window most.

    A merchant's contribution is its difference from its own mean over the
    region's earlier windows, as a share of the region's difference.
    """
    odd = R.payment_anomalies(R.payment_window(R.landing_to_events(payments))).where("is_anomaly").select(
        F.col("region").alias("_region"), F.col("window_start").alias("_at"), F.col("training_size").alias("n"), F.col("total_events").alias("total"),
        # the mean times its count is the whole number of earlier events again
        F.round(F.col("expected") * F.col("training_size")).cast("bigint").alias("earlier"))
    counts = payments.groupBy(F.col("country").alias("region"), window_start_ntz(F.col("event_ts"), R.REGION_WINDOW_MS // 1000).alias("window_start"), "merchant_id").agg(
        F.count(F.lit(1)).alias("events"))
    merchants = counts.groupBy("region", "merchant_id").agg(F.min("window_start").alias("since"))
    asked = merchants.join(odd, F.col("region").eqNullSafe(F.col("_region")) & (F.col("since") <= F.col("_at"))).select(
        "region", F.col("_at").alias("window_start"), "merchant_id", F.lit(0).cast("bigint").alias("events"), F.struct("n", "total", "earlier").alias("asked"))
    # each question follows the merchant's counts up to and including its window
    by_time = Window.partitionBy("region", "merchant_id").orderBy("window_start", F.col("asked").isNotNull())
    running = counts.withColumn("asked", F.lit(None).cast(asked.schema["asked"].dataType)).unionByName(asked).select(
        "*", F.sum("events").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("_sum"),
        F.when(F.lag("window_start").over(by_time) == F.col("window_start"), F.lag("events").over(by_time)).otherwise(F.lit(0)).alias("_here"))
    moved = running.where(F.col("asked").isNotNull()).select("region", "window_start", "merchant_id", F.col("_here").alias("events"), (F.col("_sum") - F.col("_here")).alias("_before"), "asked.*")
    change, whole = F.col("events") * F.col("n") - F.col("_before"), F.col("total") * F.col("n") - F.col("earlier")
    ranked = moved.withColumn("_part", change * F.signum(whole).cast("bigint")).where("_part > 0").withColumn(
        "driver_rank", F.row_number().over(Window.partitionBy("region", "window_start").orderBy(F.desc("_part"), "merchant_id")))
    return ranked.where(F.col("driver_rank") <= F.lit(top)).select(
        "region", "window_start", "driver_rank", "merchant_id", "events", (F.col("_before") / F.col("n")).alias("expected"), (change / whole).alias("contribution"))
