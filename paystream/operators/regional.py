"""Regional pipeline: 5-minute windows per region, a confidence-band
detector over each region's history, response actions and explanations.

The band detector scores a window against the strictly earlier windows of
its region (count ``n``, mean ``m``, sample deviation ``s``): the window is
anomalous when ``abs(x - m) > z*s + 1e-9``, with ``z`` the two-sided normal
quantile of the confidence level. It stays unscored (NULL) while ``n`` is
below the minimum training size. Flagged windows remain in later history.

History windows run over the aggregated windows, never over raw events, so
the per-region sort holds one row per window (105,120 rows per region-year).
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.columns import ntz_to_ms, safe_rate, window_start_from_ms

REGION_WINDOW_MS = 5 * 60 * 1000
REGION_KEYS = ["region", "window_start"]
BAND_SLACK = 1e-9


@dataclass(frozen=True)
class BandConfig:
    """Options of the confidence-band detector.

    ``min_training_size`` earlier windows are needed before a window is
    scored; ``confidence_percentage`` sets the band width. Seasonal
    decomposition is not supported and is refused.
    """

    min_training_size: int = 5
    confidence_percentage: float = 95.0
    enable_stl: bool = False

    @classmethod
    def from_options(cls, options: dict | None = None) -> "BandConfig":
        options = dict(options or {})
        known = {"minTrainingSize": "min_training_size", "confidencePercentage": "confidence_percentage", "enableStl": "enable_stl"}
        unknown = set(options) - set(known)
        if unknown:
            raise ValueError(f"unknown detector options: {sorted(unknown)}")
        cfg = cls(**{known[k]: v for k, v in options.items()})
        cfg.validate()
        return cfg

    def validate(self) -> None:
        if self.enable_stl:
            raise ValueError("seasonal decomposition (enableStl) is not supported")
        if not 0 < self.confidence_percentage < 100:
            raise ValueError("confidencePercentage must lie in (0, 100)")
        if self.min_training_size < 2:
            raise ValueError("minTrainingSize must be at least 2")

    @property
    def z(self) -> float:
        """Two-sided normal quantile, computed once on the driver."""
        return NormalDist().inv_cdf(0.5 + self.confidence_percentage / 200.0)


# Landing status to regional event type.
STATUS_EVENT_TYPES = {
    "DECLINED": "payment_failed",
    "APPROVED": "payment_succeeded",
    "PENDING": "payment_pending",
}


def landing_to_events(payments: DataFrame) -> DataFrame:
    """Reshape landed payments into regional events, one per row.

    The region is the payment's country as written; the event type comes
    from the exact status text (anything else is NULL); event_time is the
    UTC event_ts in epoch milliseconds. A narrow projection, so the scan
    reads only the six columns it needs.
    """
    status = F.col("status")
    event_type = F.lit(None).cast("string")
    for code, kind in reversed(list(STATUS_EVENT_TYPES.items())):
        event_type = F.when(status == F.lit(code), F.lit(kind)).otherwise(event_type)
    return payments.select(
        "event_id",
        event_type.alias("event_type"),
        "user_id",
        F.col("country").alias("region"),
        "amount",
        ntz_to_ms(F.col("event_ts")).alias("event_time"),
    )


def payment_window(events: DataFrame, size_ms: int = REGION_WINDOW_MS) -> DataFrame:
    """Count events, failures and revenue per region and tumbling window.

    ``failures`` counts ``event_type`` exactly ``payment_failed``;
    ``total_revenue`` sums every non-NULL amount, failed payments included.
    The window start is plain arithmetic on epoch milliseconds, so the
    aggregate is a single hash aggregate with a partial map-side step, which
    also absorbs a hot region.
    """
    return (
        events.select(
            "region",
            window_start_from_ms(F.col("event_time"), size_ms).alias("window_start"),
            (F.col("event_type") == F.lit("payment_failed")).alias("failed"),
            "amount",
        )
        .groupBy("region", "window_start")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("failed")).alias("failures"),
            F.sum("amount").alias("total_revenue"),
        )
    )


def _history(keys: list[str], order: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def expanding_stats(windows: DataFrame, value: str = "total_events", keys: tuple[str, ...] = ("region",), order: str = "window_start") -> DataFrame:
    """Count, mean and sample deviation of each key's strictly earlier values."""
    w = _history(list(keys), order)
    x = F.col(value).cast("double")
    return windows.select(
        *keys,
        order,
        value,
        F.count(x).over(w).alias("training_size"),
        F.avg(x).over(w).alias("hist_mean"),
        F.stddev_samp(x).over(w).alias("hist_sd"),
    )


def _band(x: Column, n: Column, m: Column, s: Column, cfg: BandConfig) -> dict[str, Column]:
    ready = n >= F.lit(cfg.min_training_size)
    z = F.lit(cfg.z)
    return {
        "is_anomaly": F.when(ready & x.isNotNull(), F.abs(x - m) > z * s + F.lit(BAND_SLACK)),
        "expected": F.when(ready, m),
        "lower": F.when(ready, m - z * s),
        "upper": F.when(ready, m + z * s),
    }


def payment_anomalies(windows: DataFrame, config: BandConfig | None = None) -> DataFrame:
    """Score each window's event count against its region's earlier windows."""
    cfg = config or BandConfig()
    cfg.validate()
    w = _history(["region"], "window_start")
    x = F.col("total_events").cast("double")
    stats = windows.select(
        "*",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("_m"),
        F.stddev_samp(x).over(w).alias("_s"),
    )
    band = _band(x, F.col("_n"), F.col("_m"), F.col("_s"), cfg)
    return stats.select(
        "region",
        "window_start",
        "total_events",
        "failures",
        "total_revenue",
        *[c.alias(k) for k, c in band.items()],
        F.col("_n").alias("training_size"),
    )


def with_failure_rate(windows: DataFrame) -> DataFrame:
    """Add failures / total_events as a double."""
    return windows.withColumn("failure_rate", safe_rate(F.col("failures"), F.col("total_events")))


def multi_metric_anomalies(windows: DataFrame, config: BandConfig | None = None) -> DataFrame:
    """Score event count, failure rate and revenue, each against its own
    non-NULL history, over one shared window specification."""
    cfg = config or BandConfig()
    cfg.validate()
    w = _history(["region"], "window_start")
    rated = with_failure_rate(windows)
    metrics = {
        "count": F.col("total_events").cast("double"),
        "rate": F.col("failure_rate"),
        "revenue": F.col("total_revenue").cast("double"),
    }
    cols = []
    for name, x in metrics.items():
        cols += [
            F.count(x).over(w).alias(f"_{name}_n"),
            F.avg(x).over(w).alias(f"_{name}_m"),
            F.stddev_samp(x).over(w).alias(f"_{name}_s"),
        ]
    stats = rated.select("*", *cols)
    flags = {
        name: _band(x, F.col(f"_{name}_n"), F.col(f"_{name}_m"), F.col(f"_{name}_s"), cfg)
        for name, x in metrics.items()
    }
    return stats.select(
        "region",
        "window_start",
        "total_events",
        "failures",
        "total_revenue",
        "failure_rate",
        flags["count"]["is_anomaly"].alias("count_anomaly"),
        flags["rate"]["is_anomaly"].alias("rate_anomaly"),
        flags["revenue"]["is_anomaly"].alias("revenue_anomaly"),
        flags["count"]["expected"].alias("count_expected"),
    )


def recovery_action(scored_cols: dict[str, Column] | None = None, min_events: int = 5, failure_rate: float = 0.25) -> Column:
    """Ordered rule chain; the first match wins and NULL never matches.

    1. ``throttle_region``: at least ``min_events`` events and a failure
       rate of at least ``failure_rate``.
    2. ``fraud_suspected``: the count is anomalous and above its mean, and
       revenue is anomalous.
    3. ``log_and_monitor``: everything else.
    """
    c = scored_cols or {}
    total = c.get("total_events", F.col("total_events"))
    rate = c.get("failure_rate", F.col("failure_rate"))
    count_anomaly = c.get("count_anomaly", F.col("count_anomaly"))
    expected = c.get("count_expected", F.col("count_expected"))
    revenue_anomaly = c.get("revenue_anomaly", F.col("revenue_anomaly"))
    throttle = F.coalesce((total >= F.lit(min_events)) & (rate >= F.lit(failure_rate)), F.lit(False))
    fraud = F.coalesce(count_anomaly & (total > expected) & revenue_anomaly, F.lit(False))
    return (
        F.when(throttle, F.lit("throttle_region"))
        .when(fraud, F.lit("fraud_suspected"))
        .otherwise(F.lit("log_and_monitor"))
    )


def recovery_actions(scored: DataFrame, min_events: int = 5, failure_rate: float = 0.25) -> DataFrame:
    """One action per scored window (from :func:`multi_metric_anomalies`)."""
    return scored.select("region", "window_start", recovery_action(None, min_events, failure_rate).alias("action"))


def action_json(actions: DataFrame) -> DataFrame:
    """Each window's action as a JSON object: region, window_start (ISO-8601
    without zone) and action. A NULL region is left out of the object."""
    payload = F.to_json(
        F.struct(
            "region",
            F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("window_start"),
            "action",
        )
    )
    return actions.select("region", "window_start", payload.alias("action_json"))


def explanation_text(region: Column, failures: Column, total_events: Column) -> Column:
    """'Anomaly detected in {region} with {failures} failures out of
    {total_events}'; NULL when any part is NULL."""
    return F.concat(
        F.lit("Anomaly detected in "),
        region,
        F.lit(" with "),
        failures.cast("string"),
        F.lit(" failures out of "),
        total_events.cast("string"),
    )


def anomaly_explanations(scored: DataFrame) -> DataFrame:
    """Describe each window whose event count is anomalous; FALSE and NULL
    flags drop out."""
    return scored.where(F.col("is_anomaly")).select(
        "region",
        "window_start",
        "failures",
        "total_events",
        explanation_text(F.col("region"), F.col("failures"), F.col("total_events")).alias("explanation"),
    )
