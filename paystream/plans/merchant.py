"""Merchant chain jobs over the landing table.

payments -> 1-minute merchant windows -> trailing baseline -> z-scores,
decline storms, percentile outliers, impossible travel -> signal vector ->
classification -> explained alerts -> explanation store and dashboard.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.columns import decline_reason_code, window_start_ntz
from paystream.operators import alerts as A
from paystream.operators import merchant as M
from paystream.plans.ingest import COPY_INTO_SQL, LandingZone, load_staged
from paystream.plans.tables import read_table
from paystream.session import run_dir, utc_now
from paystream.sources import landing as L
from paystream.sources.alert_store import ExplanationStore, GeoAlertTable
from paystream.sources.sinks import read_alert_json, write_alert_json

# Default time of the "recent alerts" dashboard tile.
DEFAULT_AS_OF = datetime(2026, 3, 2, 14, 12, 0)


class MerchantChain:
    """Every stage of the merchant chain over one payments DataFrame.

    Stages are built on first use, so a job that needs only the windows does
    not analyse the plans of the thresholds, the travel pairing or the
    explanations.
    """

    def __init__(self, payments: DataFrame, history: DataFrame | None = None):
        self.payments = payments
        self.history = history if history is not None else payments

    @cached_property
    def windows(self) -> DataFrame:
        return M.merchant_windows(self.payments)

    @cached_property
    def scores(self) -> DataFrame:
        return M.zscore_signals(M.trailing_baseline(self.windows))

    @cached_property
    def declines(self) -> DataFrame:
        return M.decline_signals(self.windows)

    @cached_property
    def thresholds(self) -> DataFrame:
        return M.amount_thresholds(self.history)

    @cached_property
    def outliers(self) -> DataFrame:
        return M.percentile_outliers(self.payments, self.thresholds)

    @cached_property
    def hops(self) -> DataFrame:
        return M.geo_velocity(self.payments)

    @cached_property
    def vector(self) -> DataFrame:
        return M.signal_vector(self.scores, self.hops, self.outliers)

    @cached_property
    def classified(self) -> DataFrame:
        return M.classify_signals(self.vector)

    @cached_property
    def alerts(self) -> DataFrame:
        return A.anomaly_explained(self.classified)


def merchant_chain(payments: DataFrame, history: DataFrame | None = None) -> MerchantChain:
    """Build the merchant chain; ``history`` feeds the percentile thresholds
    and defaults to the payments themselves."""
    return MerchantChain(payments, history)


def _chain(spark: SparkSession, tables_dir: str) -> MerchantChain:
    return merchant_chain(read_table(spark, tables_dir, "payments"))


def merchant_minute_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).windows


def merchant_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = M.trailing_baseline(_chain(spark, tables_dir).windows)
    return b.select("merchant_id", "window_start", "txn_count", "total_amount", "count_mean", "count_sd", "amount_mean", "amount_sd")


def merchant_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).scores.select(
        "merchant_id", "window_start", "txn_count", "z_count", "z_amount", "volume_signal", "value_signal"
    )


def merchant_decline_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).declines


def merchant_amount_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).thresholds


def merchant_amount_thresholds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.amount_thresholds_approx(read_table(spark, tables_dir, "payments"))


def merchant_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).outliers


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).hops


def merchant_signal_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).vector


def merchant_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).classified


def merchant_alerts_explained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain(spark, tables_dir).alerts


def merchant_unexplained(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = read_table(spark, tables_dir, "alert_store")
    return A.unexplained(_chain(spark, tables_dir).alerts, store)


def merchant_explanation_budget(spark: SparkSession, tables_dir: str, max_per_hour: int = 20, version: str = "narrator-v1") -> DataFrame:
    store = read_table(spark, tables_dir, "alert_store")
    fresh = A.unexplained(_chain(spark, tables_dir).alerts, store)
    return A.explanation_budget(fresh, store, max_per_hour, version)


def explanation_store_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.first_stored(read_table(spark, tables_dir, "alert_store"))


def dashboard_latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_alerts(_chain(spark, tables_dir).alerts)


def dashboard_latest_geo_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_geo_alerts(_chain(spark, tables_dir).hops)


def dashboard_recent_alert_count(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return A.recent_alert_count(_chain(spark, tables_dir).alerts, as_of)


def decline_reason_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_table(spark, tables_dir, "payments")
    return p.select("event_id", "status", "decline_reason", decline_reason_code(F.col("decline_reason")).alias("reason_code"))


def merchant_decline_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined payments per merchant minute and normalized reason."""
    p = read_table(spark, tables_dir, "payments")
    return (
        p.where(F.col("status") == F.lit("DECLINED"))
        .select(
            "merchant_id",
            window_start_ntz(F.col("event_ts"), 60).alias("window_start"),
            decline_reason_code(F.col("decline_reason")).alias("reason_code"),
        )
        .groupBy("merchant_id", "window_start", "reason_code")
        .agg(F.count(F.lit(1)).alias("declined"))
    )


def materialize_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append template explanations of new (window, merchant) pairs to a copy
    of the explanation store, run the append a second time (which must add
    nothing), and return the store afterwards."""
    root = run_dir(spark, "explanations")
    store = ExplanationStore(spark, f"{root}/store")
    store.seed(read_table(spark, tables_dir, "alert_store"))
    alerts = _written(_chain(spark, tables_dir).alerts, f"{root}/alerts")
    store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-1")
    _expect_nothing(store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-2"), "explanation store")
    return store.read()


def alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the explained alerts as JSON-lines files in a new folder and
    return the folder read back with the alert types."""
    path = f"{run_dir(spark, 'alert-sink')}/alerts"
    write_alert_json(_chain(spark, tables_dir).alerts, path)
    return read_alert_json(spark, path)


def merchant_alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole merchant chain over the landing table, with its window and
    signal-vector tables written, and explanations appended to a copy of the
    store for alerts not stored before. Returns the appended alerts; a
    second append over the same alerts must add nothing."""
    root = run_dir(spark, "merchant-backfill")
    payments = read_table(spark, tables_dir, "payments")
    windows_path = f"{root}/merchant_windows"
    M.merchant_windows(payments).write.mode("overwrite").parquet(windows_path)
    windows = spark.read.parquet(windows_path)
    scores = M.zscore_signals(M.trailing_baseline(windows))
    outliers = M.percentile_outliers(payments, M.amount_thresholds(payments))
    vector_path = f"{root}/signal_vector"
    M.signal_vector(scores, M.geo_velocity(payments), outliers).write.mode("overwrite").parquet(vector_path)
    alerts = A.anomaly_explained(M.classify_signals(spark.read.parquet(vector_path)))
    store = ExplanationStore(spark, f"{root}/store")
    store.seed(read_table(spark, tables_dir, "alert_store"))
    added = store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-1")
    _expect_nothing(store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-2"), "explanation store")
    return added.select(*A.ALERT_COLUMNS)


def geo_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each impossible-travel payment once, with the step-up action,
    in a new alert table; a rerun over the same payments must add nothing."""
    root = run_dir(spark, "geo-alerts")
    table = GeoAlertTable(spark, f"{root}/table")
    flagged = _written(A.geo_alerts(M.geo_velocity(read_table(spark, tables_dir, "payments"))), f"{root}/flagged")
    table.append_new(flagged, f"{root}/batch-1")
    _expect_nothing(table.append_new(flagged, f"{root}/batch-2"), "geo alert table")
    return table.read()


def staged_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files to stored explanations: load the files into a new
    landing table, run the merchant chain over the landed rows only, and
    append explanations of alerts whose pair is not in the store. Returns
    the appended alerts. A second run over the same files must load and
    append nothing."""
    root = run_dir(spark, "staged-to-alerts")
    zone = LandingZone(f"{root}/zone")
    staged = read_table(spark, tables_dir, "staged_files")
    store = ExplanationStore(spark, f"{root}/store")
    store.seed(read_table(spark, tables_dir, "alert_store"))

    load_staged(spark, staged, zone, "run-1")
    alerts = _written(merchant_chain(L.read_landing(spark, zone.landing)).alerts, f"{root}/alerts")
    added = store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-1")
    loaded_again = load_staged(spark, staged, zone, "run-2")
    if loaded_again:
        raise RuntimeError(f"second load over the same files added {loaded_again} rows")
    # nothing was landed since, so the alerts are still the same
    _expect_nothing(store.append_alerts(alerts, A.TEMPLATE_VERSION, utc_now(), f"{root}/batch-2"), "explanation store")
    return added.select(*A.ALERT_COLUMNS)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Rows written once and read back, for jobs that use them more than once."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _expect_nothing(appended: DataFrame, table: str) -> None:
    n = appended.count()
    if n:
        raise RuntimeError(f"rerun appended {n} rows to the {table}")


# Reference SQL (DuckDB dialect) stating what the merchant jobs return, used
# by the tests to check the DataFrame code against an independent engine.
MERCHANT_WINDOWS_SQL = """
SELECT merchant_id, date_trunc('minute', event_ts) AS window_start,
       COUNT(*)::BIGINT AS txn_count,
       (COUNT(*) FILTER (WHERE status = 'DECLINED'))::BIGINT AS declined_count,
       (COUNT(*) FILTER (WHERE status = 'DECLINED'))::DOUBLE / COUNT(*) AS decline_rate,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount
FROM payments GROUP BY ALL
"""

TRAILING_BASELINE_SQL = f"""
WITH mw AS ({MERCHANT_WINDOWS_SQL}), f AS (
  SELECT mw.*,
    SUM(txn_count::HUGEINT) OVER w AS cs, SUM(txn_count::HUGEINT * txn_count) OVER w AS cq,
    SUM((total_amount * 100)::HUGEINT) OVER w AS sa,
    SUM((total_amount * 100)::HUGEINT * (total_amount * 100)::HUGEINT) OVER w AS qa,
    MIN(window_start) OVER (PARTITION BY merchant_id) AS first_ws
  FROM mw
  WINDOW w AS (PARTITION BY merchant_id ORDER BY window_start
               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT merchant_id, window_start, txn_count, total_amount,
  CASE WHEN window_start >= first_ws + INTERVAL 60 MINUTE THEN coalesce(cs, 0)::DOUBLE / 60 END AS count_mean,
  CASE WHEN window_start >= first_ws + INTERVAL 60 MINUTE
       THEN sqrt(greatest(60 * coalesce(cq, 0) - coalesce(cs, 0) * coalesce(cs, 0), 0)::DOUBLE / (60 * 59)) END AS count_sd,
  CASE WHEN window_start >= first_ws + INTERVAL 60 MINUTE THEN coalesce(sa, 0)::DOUBLE / 6000 END AS amount_mean,
  CASE WHEN window_start >= first_ws + INTERVAL 60 MINUTE
       THEN sqrt(greatest(60 * coalesce(qa, 0) - coalesce(sa, 0) * coalesce(sa, 0), 0)::DOUBLE / (60 * 59)) / 100 END AS amount_sd
FROM f
"""

ZSCORE_SIGNALS_SQL = f"""
WITH b AS ({TRAILING_BASELINE_SQL}), z AS (
  SELECT merchant_id, window_start, txn_count,
         (txn_count - count_mean) / greatest(count_sd, 1) AS z_count,
         (total_amount::DOUBLE - amount_mean) / greatest(amount_sd, 1) AS z_amount
  FROM b
)
SELECT *, coalesce(z_count >= 3 AND txn_count >= 10, false) AS volume_signal,
          coalesce(z_amount >= 3 AND txn_count >= 10, false) AS value_signal
FROM z
"""

DECLINE_SIGNALS_SQL = f"""
SELECT merchant_id, window_start, txn_count, declined_count, decline_rate
FROM ({MERCHANT_WINDOWS_SQL}) mw WHERE decline_rate >= 0.25 AND txn_count >= 5
"""

AMOUNT_THRESHOLDS_SQL = """
WITH pair AS (
  SELECT merchant_id, currency, COUNT(*)::BIGINT AS n, round(quantile_cont(amount::DOUBLE, 0.99), 4) AS t
  FROM payments GROUP BY ALL
), cur AS (
  SELECT currency, round(quantile_cont(amount::DOUBLE, 0.99), 4) AS ct FROM payments GROUP BY ALL
)
SELECT merchant_id, pair.currency, n AS rows,
       CASE WHEN n >= 20 THEN t ELSE ct END AS threshold,
       CASE WHEN n >= 20 THEN 'merchant' ELSE 'currency' END AS basis
FROM pair LEFT JOIN cur ON pair.currency = cur.currency
"""

PERCENTILE_OUTLIERS_SQL = f"""
SELECT p.event_id, p.event_ts, p.user_id, p.merchant_id, p.currency, p.amount, t.threshold
FROM payments p JOIN ({AMOUNT_THRESHOLDS_SQL}) t
  ON p.merchant_id = t.merchant_id AND p.currency = t.currency
WHERE p.amount::DOUBLE > t.threshold
"""

GEO_VELOCITY_SQL = """
WITH pts AS (
  SELECT event_id, user_id, merchant_id, event_ts, city, lat, lon,
         lag(event_ts) OVER w AS prev_event_ts, lag(city) OVER w AS prev_city,
         lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon
  FROM payments WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ts ASC NULLS FIRST, event_id ASC NULLS FIRST,
               merchant_id ASC NULLS FIRST, city ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST)
), d AS (
  SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2)))) AS distance_km,
         greatest(epoch_us(event_ts) - epoch_us(prev_event_ts), 1000000) / 1e6 AS secs
  FROM pts WHERE prev_event_ts IS NOT NULL
)
SELECT event_id, user_id, merchant_id, prev_event_ts, event_ts, prev_city, city,
       distance_km, distance_km / (secs / 3600.0) AS speed_kmh
FROM d WHERE distance_km >= 100 AND distance_km / (secs / 3600.0) > 1000
"""

SIGNAL_VECTOR_SQL = f"""
WITH z AS ({ZSCORE_SIGNALS_SQL}), mw AS ({MERCHANT_WINDOWS_SQL}),
g AS (SELECT merchant_id, date_trunc('minute', event_ts) AS window_start, COUNT(*)::BIGINT AS geo_hops
      FROM ({GEO_VELOCITY_SQL}) x GROUP BY ALL),
o AS (SELECT merchant_id, date_trunc('minute', event_ts) AS window_start, COUNT(*)::BIGINT AS outliers
      FROM ({PERCENTILE_OUTLIERS_SQL}) y GROUP BY ALL)
SELECT mw.merchant_id, mw.window_start, mw.txn_count, mw.declined_count, mw.decline_rate,
       z.z_count, z.z_amount, coalesce(g.geo_hops, 0) AS geo_hops, coalesce(o.outliers, 0) AS outliers
FROM mw JOIN z USING (merchant_id, window_start)
LEFT JOIN g USING (merchant_id, window_start)
LEFT JOIN o USING (merchant_id, window_start)
"""

CLASSIFY_SIGNALS_SQL = f"""
WITH v AS ({SIGNAL_VECTOR_SQL}), c AS (
  SELECT *, CASE
      WHEN z_count >= 3 AND txn_count >= 10 THEN 'volume_spike'
      WHEN geo_hops > 0 THEN 'geo_velocity'
      WHEN decline_rate >= 0.25 AND txn_count >= 5 THEN 'decline_spike'
      WHEN z_amount >= 3 AND txn_count >= 10 THEN 'value_spike'
      WHEN outliers > 0 THEN 'amount_outlier' END AS primary_signal
  FROM v
)
SELECT merchant_id, window_start, txn_count, declined_count, z_count, primary_signal,
  CASE primary_signal WHEN 'volume_spike' THEN 'throttle_merchant' WHEN 'geo_velocity' THEN 'step_up_auth'
       WHEN 'decline_spike' THEN 'throttle_merchant' WHEN 'value_spike' THEN 'fraud_suspected'
       ELSE 'log_and_monitor' END AS recommended_action
FROM c WHERE primary_signal IS NOT NULL
"""

ANOMALY_EXPLAINED_SQL = f"""
SELECT window_start, merchant_id, txn_count, declined_count, z_count, primary_signal, recommended_action,
       primary_signal || ' at ' || merchant_id || ': ' || txn_count::VARCHAR || ' payments, '
       || declined_count::VARCHAR || ' declined' AS summary
FROM ({CLASSIFY_SIGNALS_SQL}) c
"""

UNEXPLAINED_ANOMALIES_SQL = f"""
SELECT * FROM ({ANOMALY_EXPLAINED_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM alert_store s
                  WHERE s.window_start = a.window_start AND s.merchant_id = a.merchant_id)
"""

LATEST_ALERTS_SQL = f"""
SELECT window_start, merchant_id, txn_count, z_count, primary_signal, summary, recommended_action
FROM ({ANOMALY_EXPLAINED_SQL}) a ORDER BY window_start DESC, merchant_id LIMIT 5
"""

LATEST_GEO_ALERTS_SQL = f"""
SELECT * FROM ({GEO_VELOCITY_SQL}) g
ORDER BY event_ts DESC, event_id, user_id, merchant_id, prev_event_ts, prev_city NULLS FIRST, city NULLS FIRST
LIMIT 5
"""

RECENT_ALERT_COUNT_SQL = f"""
SELECT COUNT(*)::BIGINT AS alert_count FROM ({ANOMALY_EXPLAINED_SQL}) a
WHERE window_start > TIMESTAMP '2026-03-02 14:12:00' - INTERVAL 5 MINUTE
"""

STORED_ALERT_FIRST_WINS_SQL = """
SELECT window_start, merchant_id, primary_signal, recommended_action, txn_count, declined_count,
       summary, explainer_version, explained_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, merchant_id
      ORDER BY explained_at ASC NULLS LAST, primary_signal ASC NULLS LAST, summary ASC NULLS LAST,
               explainer_version ASC NULLS LAST, recommended_action ASC NULLS LAST,
               txn_count ASC NULLS LAST, declined_count ASC NULLS LAST) AS rn
  FROM alert_store) WHERE rn = 1
"""

EXPLANATION_BUDGET_SQL = f"""
WITH fresh AS ({UNEXPLAINED_ANOMALIES_SQL}),
used AS (SELECT date_trunc('hour', window_start) AS h, COUNT(*) AS used
         FROM (SELECT DISTINCT window_start, merchant_id FROM alert_store) GROUP BY ALL),
r AS (SELECT window_start, merchant_id, date_trunc('hour', window_start) AS h,
             row_number() OVER (PARTITION BY date_trunc('hour', window_start) ORDER BY window_start, merchant_id) AS rk
      FROM fresh)
SELECT window_start, merchant_id, coalesce(used, 0) + rk <= 20 AS used_explainer,
       CASE WHEN coalesce(used, 0) + rk <= 20 THEN 'narrator-v1' ELSE 'template' END AS explainer_version
FROM r LEFT JOIN used USING (h)
"""

NORMALIZE_DECLINE_REASON_SQL = """
SELECT event_id, status, decline_reason,
  CASE WHEN decline_reason IS NULL THEN NULL
       WHEN lower(trim(decline_reason, ' ' || chr(9))) IN ('insufficient_funds', 'do_not_honor', 'expired_card', 'fraud_suspected')
       THEN lower(trim(decline_reason, ' ' || chr(9))) ELSE 'other' END AS reason_code
FROM payments
"""

MERCHANT_DECLINE_REASONS_SQL = """
SELECT merchant_id, date_trunc('minute', event_ts) AS window_start,
  CASE WHEN decline_reason IS NULL THEN NULL
       WHEN lower(trim(decline_reason, ' ' || chr(9))) IN ('insufficient_funds', 'do_not_honor', 'expired_card', 'fraud_suspected')
       THEN lower(trim(decline_reason, ' ' || chr(9))) ELSE 'other' END AS reason_code,
  COUNT(*)::BIGINT AS declined
FROM payments WHERE status = 'DECLINED' GROUP BY ALL
"""

ALERT_SINK_SQL = ANOMALY_EXPLAINED_SQL

MERCHANT_ALERT_BACKFILL_SQL = UNEXPLAINED_ANOMALIES_SQL

GEO_VELOCITY_ALERTS_SQL = f"""
SELECT *, 'step_up_auth' AS recommended_action FROM ({GEO_VELOCITY_SQL}) g
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_ts, prev_event_ts, prev_city NULLS FIRST,
                           distance_km, speed_kmh, user_id, merchant_id, city NULLS FIRST) = 1
"""

STAGED_TO_ALERTS_SQL = f"""
WITH payments AS ({COPY_INTO_SQL})
SELECT * FROM ({UNEXPLAINED_ANOMALIES_SQL}) u
"""
