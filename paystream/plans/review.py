"""Jobs that review merchant alerts and explain them within a budget."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import alerts as A
from paystream.operators import merchant as M
from paystream.operators import review as V
from paystream.plans.ingest import DEDUP_PAYMENTS_SQL
from paystream.plans.merchant import (
    ANOMALY_EXPLAINED_SQL,
    CLASSIFY_SIGNALS_SQL,
    EXPLANATION_BUDGET_SQL,
    GEO_VELOCITY_SQL,
    MERCHANT_WINDOWS_SQL,
    PERCENTILE_OUTLIERS_SQL,
    SIGNAL_VECTOR_SQL,
    STORED_ALERT_FIRST_WINS_SQL,
    UNEXPLAINED_ANOMALIES_SQL,
    ZSCORE_SIGNALS_SQL,
    merchant_chain,
)
from paystream.plans.regional import REGIONAL_WINDOWS_FROM_LANDING_SQL
from paystream.plans.tables import read_table
from paystream.session import run_dir, stored, utc_now
from paystream.sources import landing as L
from paystream.sources.alert_store import ExplanationStore


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments behind every merchant alert. Outliers, hops and alerts are few
    and written once, so that the alerts and their evidence share them."""
    chain = merchant_chain(read_table(spark, tables_dir, "payments"))
    outliers = stored(M.percentile_outliers(chain.payments, chain.thresholds, carry=("status",)), "outliers")
    hops = stored(M.geo_velocity(chain.payments, carry=("amount", "currency", "status")), "hops")
    classified = stored(M.classify_signals(M.signal_vector(chain.scores, hops, outliers)), "classified")
    return V.alert_evidence(classified, chain.payments, outliers, hops)


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant alerts merged into one row per incident."""
    return V.alert_incidents(merchant_chain(read_table(spark, tables_dir, "payments")).alerts)


def alert_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored explanation checked against the recomputed alerts."""
    chain = merchant_chain(read_table(spark, tables_dir, "payments"))
    return V.alert_audit(chain.alerts, read_table(spark, tables_dir, "alert_store"), chain.windows)


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of each merchant signal at several thresholds."""
    payments = read_table(spark, tables_dir, "payments")
    chain = merchant_chain(payments)
    vector = M.signal_vector(chain.scores, chain.hops, chain.outliers)
    return V.signal_backtest(vector, payments)


def user_spend_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments far above the user's own earlier ones, each delivery once."""
    return V.user_spend_anomalies(L.first_delivery(read_table(spark, tables_dir, "payments")))


def regional_anomaly_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchants behind each anomalous regional window."""
    return V.regional_anomaly_drivers(read_table(spark, tables_dir, "payments"))


def clean_minutes_explained(alert: dict) -> str:
    """A stand-in for a costly explainer: it describes alerts without declines
    and fails on the others."""
    if alert["declined_count"] > 0:
        raise ValueError("declined payments need an analyst")
    return f"Explained: {alert['summary']}"


def budgeted_explanations(spark: SparkSession, tables_dir: str, explainer: Callable[[dict], str] = clean_minutes_explained,
                          max_per_hour: int = 20, version: str = "explainer-v1") -> DataFrame:
    """Explain new alerts, within an hourly budget of calls to the explainer,
    and append them to a copy of the explanation store. Returns the appended
    rows; a second run finds no new alert, so it calls and appends nothing."""
    root = run_dir(spark, "budgeted-explanations")
    store = ExplanationStore(spark, f"{root}/store")
    store.seed(read_table(spark, tables_dir, "alert_store"))
    merchant_chain(read_table(spark, tables_dir, "payments")).alerts.write.parquet(f"{root}/alerts")
    alerts = spark.read.parquet(f"{root}/alerts")

    def run(name: str) -> DataFrame:
        explained = A.explained_within_budget(A.unexplained(alerts, store.read()), store.read(), explainer, max_per_hour, version)
        # written before the store compares keys, so that no call is made twice
        explained.write.parquet(f"{root}/{name}-explained")
        stamp = F.lit(utc_now()).cast("timestamp_ntz").alias("explained_at")
        return store.append_new(spark.read.parquet(f"{root}/{name}-explained"), f"{root}/{name}", lambda rows: rows.select("*", stamp))

    added = run("first")
    if run("second").count():
        raise RuntimeError("a second run explained alerts again")
    return added.select(*[c for c in A.STORE_COLUMNS if c != "explained_at"])


# Reference SQL (DuckDB dialect) stating what these jobs return.
_TRAVEL_PAYMENTS_SQL = GEO_VELOCITY_SQL.replace("SELECT event_id,", "SELECT amount, currency, status, event_id,").replace(
    "lon ASC NULLS FIRST)", "lon ASC NULLS FIRST, amount ASC NULLS FIRST, currency ASC NULLS FIRST, status ASC NULLS FIRST)")

ALERT_EVIDENCE_SQL = f"""
WITH c AS ({CLASSIFY_SIGNALS_SQL}),
p AS (SELECT *, date_trunc('minute', event_ts) AS window_start FROM payments)
SELECT c.window_start, c.merchant_id, primary_signal, event_id, event_ts, user_id, amount, currency, status
FROM c JOIN p USING (merchant_id, window_start)
WHERE primary_signal IN ('volume_spike', 'value_spike') OR (primary_signal = 'decline_spike' AND status = 'DECLINED')
   OR (primary_signal = 'amount_outlier' AND EXISTS (SELECT 1 FROM ({PERCENTILE_OUTLIERS_SQL}) o
       WHERE o.merchant_id = p.merchant_id AND o.currency = p.currency AND p.amount::DOUBLE > o.threshold))
UNION ALL
SELECT c.window_start, c.merchant_id, primary_signal, g.event_id, g.event_ts, g.user_id, g.amount, g.currency, g.status
FROM c JOIN ({_TRAVEL_PAYMENTS_SQL}) g ON c.merchant_id = g.merchant_id AND c.window_start = date_trunc('minute', g.event_ts)
WHERE primary_signal = 'geo_velocity'
"""

ALERT_INCIDENTS_SQL = f"""
WITH a AS ({ANOMALY_EXPLAINED_SQL}), o AS (
  SELECT *, coalesce(window_start - lag(window_start) OVER w > INTERVAL 5 MINUTE, true) AS opens,
         list_position(['volume_spike', 'geo_velocity', 'decline_spike', 'value_spike', 'amount_outlier'], primary_signal) AS k
  FROM a WINDOW w AS (PARTITION BY merchant_id ORDER BY window_start)
), i AS (SELECT *, SUM(opens::INT) OVER (PARTITION BY merchant_id ORDER BY window_start) AS incident FROM o)
SELECT merchant_id, min(window_start) AS incident_start, max(window_start) + INTERVAL 1 MINUTE AS incident_end, COUNT(*)::BIGINT AS alert_minutes,
       SUM(txn_count)::BIGINT AS txn_count, SUM(declined_count)::BIGINT AS declined_count, max(z_count) AS peak_z_count,
       arg_min(primary_signal, k) AS primary_signal, arg_min(recommended_action, k) AS recommended_action
FROM i GROUP BY merchant_id, incident
"""

ALERT_AUDIT_SQL = f"""
WITH a AS ({ANOMALY_EXPLAINED_SQL}), s AS ({STORED_ALERT_FIRST_WINS_SQL}), b AS (
  SELECT coalesce(a.window_start, s.window_start) AS window_start, coalesce(a.merchant_id, s.merchant_id) AS merchant_id,
         s.primary_signal AS stored_signal, a.primary_signal AS signal, s.recommended_action AS stored_action, a.recommended_action AS action,
         s.txn_count AS stored_txn_count, s.declined_count AS stored_declined_count
  FROM a FULL JOIN s ON a.window_start = s.window_start AND a.merchant_id = s.merchant_id
)
SELECT b.window_start, b.merchant_id,
  CASE WHEN stored_signal IS NULL THEN 'missing' WHEN signal IS NULL THEN 'withdrawn'
       WHEN stored_signal = signal AND stored_action = action AND stored_txn_count = m.txn_count AND stored_declined_count = m.declined_count THEN 'confirmed'
       ELSE 'changed' END AS outcome,
  stored_signal, signal, stored_action, action, stored_txn_count, coalesce(m.txn_count, 0) AS txn_count,
  stored_declined_count, coalesce(m.declined_count, 0) AS declined_count
FROM b LEFT JOIN ({MERCHANT_WINDOWS_SQL}) m ON m.window_start = b.window_start AND m.merchant_id = b.merchant_id
"""

SIGNAL_BACKTEST_SQL = f"""
WITH v AS MATERIALIZED (
  SELECT s.*, z.z_amount AS za, EXISTS (SELECT 1 FROM payments p WHERE p.merchant_id = s.merchant_id AND date_trunc('minute', p.event_ts) = s.window_start
    AND p.status = 'DECLINED' AND lower(trim(p.decline_reason, ' ' || chr(9))) = 'fraud_suspected') AS fraud
  FROM ({SIGNAL_VECTOR_SQL}) s JOIN ({ZSCORE_SIGNALS_SQL}) z USING (merchant_id, window_start)
), t(signal, threshold) AS (
  VALUES ('volume_spike', 2.0::DOUBLE), ('volume_spike', 3.0), ('volume_spike', 4.0), ('volume_spike', 5.0), ('value_spike', 2.0), ('value_spike', 3.0),
         ('value_spike', 4.0), ('value_spike', 5.0), ('decline_spike', 0.1), ('decline_spike', 0.25), ('decline_spike', 0.5), ('geo_velocity', 1.0), ('amount_outlier', 1.0)
), h AS (
  SELECT t.signal, t.threshold, fraud, coalesce(CASE t.signal
      WHEN 'volume_spike' THEN z_count >= t.threshold AND txn_count >= 10 WHEN 'value_spike' THEN za >= t.threshold AND txn_count >= 10
      WHEN 'decline_spike' THEN decline_rate >= t.threshold AND txn_count >= 5 WHEN 'geo_velocity' THEN geo_hops >= 1 ELSE outliers >= 1 END, false) AS hit
  FROM v, t
), c AS (
  SELECT signal, threshold, COUNT(*) FILTER (WHERE hit) AS flagged, COUNT(*) FILTER (WHERE hit AND fraud) AS hits, COUNT(*) FILTER (WHERE NOT hit AND fraud) AS missed
  FROM h GROUP BY ALL
)
SELECT *, hits / nullif(flagged, 0) AS "precision", hits / nullif(hits + missed, 0) AS recall FROM c
"""

USER_SPEND_ANOMALIES_SQL = f"""
WITH d AS ({DEDUP_PAYMENTS_SQL}), h AS (
  SELECT event_id, user_id, merchant_id, event_ts, currency, amount, COUNT(*) OVER w AS n,
         SUM((amount * 100)::HUGEINT) OVER w AS s, SUM((amount * 100)::HUGEINT * (amount * 100)::HUGEINT) OVER w AS q
  FROM d WINDOW w AS (PARTITION BY user_id, currency ORDER BY event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), z AS (
  SELECT *, s::DOUBLE / (n * 100) AS usual_amount,
         (amount::DOUBLE - s::DOUBLE / (n * 100)) / greatest(sqrt(greatest(n * q - s * s, 0)::DOUBLE / (n::DOUBLE * (n - 1))) / 100, 1) AS z_amount
  FROM h WHERE n >= 5
)
SELECT event_id, user_id, merchant_id, event_ts, currency, amount, n AS history_count, usual_amount, z_amount FROM z WHERE z_amount >= 3
"""

REGIONAL_ANOMALY_DRIVERS_SQL = f"""
WITH w AS (SELECT region, window_start, total_events, COUNT(*) OVER h AS n, SUM(total_events) OVER h AS earlier, stddev_samp(total_events) OVER h AS sd
           FROM ({REGIONAL_WINDOWS_FROM_LANDING_SQL}) x WINDOW h AS (PARTITION BY region ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
a AS (SELECT * FROM w WHERE n >= 5 AND abs(total_events - earlier / n) > 1.959963984540054 * sd + 1e-9),
c AS (
  SELECT a.region, a.window_start, p.merchant_id, a.n, a.total_events, a.earlier,
         COUNT(*) FILTER (WHERE p.event_ts >= a.window_start) AS events, COUNT(*) FILTER (WHERE p.event_ts < a.window_start) AS before
  FROM a JOIN payments p ON p.country IS NOT DISTINCT FROM a.region AND p.event_ts < a.window_start + INTERVAL 5 MINUTE GROUP BY ALL
), r AS (
  SELECT *, (events * n - before) * sign(total_events * n - earlier) AS part FROM c
)
SELECT region, window_start, row_number() OVER (PARTITION BY region, window_start ORDER BY part DESC, merchant_id) AS driver_rank, merchant_id, events,
       before / n AS expected, (events * n - before) / (total_events * n - earlier) AS contribution
FROM r WHERE part > 0 QUALIFY driver_rank <= 5
"""

BUDGETED_EXPLANATIONS_SQL = f"""
SELECT u.window_start, u.merchant_id, primary_signal, recommended_action, txn_count, declined_count,
       CASE WHEN used_explainer AND declined_count = 0 THEN 'Explained: ' || summary ELSE summary END AS summary,
       CASE WHEN used_explainer AND declined_count = 0 THEN 'explainer-v1' ELSE 'template' END AS explainer_version
FROM ({UNEXPLAINED_ANOMALIES_SQL}) u JOIN ({EXPLANATION_BUDGET_SQL}) b USING (window_start, merchant_id)
"""
