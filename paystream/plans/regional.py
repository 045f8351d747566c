"""Regional chain jobs over the payment-event topic.

topic_records -> replay removal -> decode -> 5-minute regional windows ->
band scores -> explanations and actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.operators import regional as R
from paystream.plans.tables import read_table
from paystream.session import run_dir
from paystream.sources import topic


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, _ = topic.decode_topic_records(read_table(spark, tables_dir, "topic_records"))
    return events


def regional_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payment_window(_events(spark, tables_dir))


def decoded_topic_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed regional events, each topic record once."""
    return _events(spark, tables_dir)


def deduplicated_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records without replays, earliest receive time kept."""
    return topic.dedup_topic_records(read_table(spark, tables_dir, "topic_records"))


def region_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.expanding_stats(regional_windows(spark, tables_dir))


def regional_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payment_anomalies(regional_windows(spark, tables_dir))


def regional_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.anomaly_explanations(regional_anomalies(spark, tables_dir))


def regional_multi_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.multi_metric_anomalies(regional_windows(spark, tables_dir))


def regional_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recovery_actions(regional_multi_metric(spark, tables_dir))


def regional_action_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.action_json(regional_actions(spark, tables_dir))


def register_regional_views(spark: SparkSession, events: DataFrame, band: R.BandConfig | None = None) -> None:
    """Register the chain as three stacked SQL views.

    ``payment_window`` groups the decoded events, ``payment_anomalies``
    scores it with a window over each region's history, and
    ``anomaly_explanations`` keeps the flagged windows. The views hold no
    copy: they are re-evaluated over their input on every query.
    """
    cfg = band or R.BandConfig()
    cfg.validate()
    events.createOrReplaceTempView("regional_events")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW payment_window AS
        SELECT region,
               TIMESTAMPADD(MILLISECOND, event_time - pmod(event_time, {R.REGION_WINDOW_MS}),
                            TIMESTAMP_NTZ'1970-01-01 00:00:00') AS window_start,
               COUNT(*) AS total_events,
               COUNT_IF(event_type = 'payment_failed') AS failures,
               SUM(amount) AS total_revenue
        FROM regional_events
        GROUP BY 1, 2
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW payment_anomalies AS
        WITH h AS (
          SELECT *,
                 COUNT(total_events) OVER w AS n,
                 AVG(CAST(total_events AS DOUBLE)) OVER w AS m,
                 STDDEV_SAMP(CAST(total_events AS DOUBLE)) OVER w AS s
          FROM payment_window
          WINDOW w AS (PARTITION BY region ORDER BY window_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        )
        SELECT region, window_start, total_events, failures, total_revenue,
               CASE WHEN n >= {cfg.min_training_size}
                    THEN ABS(total_events - m) > {cfg.z!r} * s + {R.BAND_SLACK!r} END AS is_anomaly,
               CASE WHEN n >= {cfg.min_training_size} THEN m END AS expected,
               CASE WHEN n >= {cfg.min_training_size} THEN m - {cfg.z!r} * s END AS lower,
               CASE WHEN n >= {cfg.min_training_size} THEN m + {cfg.z!r} * s END AS upper,
               n AS training_size
        FROM h
        """
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY VIEW anomaly_explanations AS
        SELECT region, window_start, failures, total_events,
               CONCAT('Anomaly detected in ', region, ' with ', CAST(failures AS STRING),
                      ' failures out of ', CAST(total_events AS STRING)) AS explanation
        FROM payment_anomalies
        WHERE is_anomaly IS TRUE
        """
    )


def regional_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the regional views and query the last one."""
    register_regional_views(spark, _events(spark, tables_dir))
    return spark.table("anomaly_explanations")


def landing_regional_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payments reshaped into regional events."""
    return R.landing_to_events(read_table(spark, tables_dir, "payments"))


def landing_regional_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute regional windows over the landing table's events."""
    return R.payment_window(landing_regional_events(spark, tables_dir))


def regional_backfill(spark: SparkSession, tables_dir: str, root: str | None = None, band: R.BandConfig | None = None) -> DataFrame:
    """The whole regional chain over the topic history, written as tables.

    Undecodable records go to a quarantine table; windows, scores,
    explanations and action JSON are each written to their own table under
    ``root`` (a new folder of the shared folder by default), replacing what
    an earlier run wrote there. The windows table is written once and every
    later table reads it, so the topic is decoded and grouped once. Returns
    the anomalous windows with their explanation and action.
    """
    root = root or run_dir(spark, "regional-backfill")
    records = read_table(spark, tables_dir, "topic_records")
    unique = topic.first_readable(records)
    topic.undecodable_records(unique).write.mode("overwrite").parquet(f"{root}/quarantine")
    R.payment_window(topic.decode_events(unique)).write.mode("overwrite").parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    R.payment_anomalies(windows, band).write.mode("overwrite").parquet(f"{root}/anomalies")
    R.multi_metric_anomalies(windows, band).write.mode("overwrite").parquet(f"{root}/scores")
    anomalies = spark.read.parquet(f"{root}/anomalies")
    actions = R.recovery_actions(spark.read.parquet(f"{root}/scores"))
    R.anomaly_explanations(anomalies).write.mode("overwrite").parquet(f"{root}/explanations")
    R.action_json(actions).write.mode("overwrite").parquet(f"{root}/actions")
    explanations = spark.read.parquet(f"{root}/explanations")
    same = explanations["region"].eqNullSafe(actions["region"]) & (explanations["window_start"] == actions["window_start"])
    return explanations.join(actions, same, "left").select(
        explanations["region"], explanations["window_start"], "total_events", "failures", "explanation", "action"
    )


# Reference SQL (DuckDB dialect) stating what the regional jobs return, used
# by the tests to check the DataFrame code against an independent engine.
# Each statement reads the raw tables registered as views under their names.
DECODED_TOPIC_EVENTS_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", coalesce(arg_min(record_value, record_ts) FILTER (WHERE record_value IS NOT NULL), NULL) AS record_value
  FROM topic_records GROUP BY ALL
), j AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(record_value) THEN CAST(record_value AS JSON) END AS v
  FROM recs
), ok AS (
  SELECT * FROM j
  WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.event_time') IN ('UBIGINT', 'BIGINT')
)
SELECT topic, "partition", "offset",
       json_extract_string(v, '$.event_type') AS event_type,
       json_extract_string(v, '$.user_id') AS user_id,
       json_extract_string(v, '$.region') AS region,
       TRY_CAST(trim(json_extract_string(v, '$.amount')) AS DECIMAL(12,2)) AS amount,
       CAST(json_extract_string(v, '$.event_time') AS BIGINT) AS event_time,
       make_timestamp(CAST(json_extract_string(v, '$.event_time') AS BIGINT) * 1000) AS event_ts
FROM ok
"""

PAYMENT_WINDOW_SQL = f"""
WITH ev AS ({DECODED_TOPIC_EVENTS_SQL})
SELECT region,
       make_timestamp((event_time // 300000) * 300000 * 1000) AS window_start,
       COUNT(*)::BIGINT AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'payment_failed')::BIGINT AS failures,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS total_revenue
FROM ev GROUP BY ALL
"""

EXPANDING_STATS_SQL = f"""
WITH pw AS ({PAYMENT_WINDOW_SQL})
SELECT region, window_start, total_events,
       COUNT(total_events) OVER w AS training_size,
       AVG(total_events::DOUBLE) OVER w AS hist_mean,
       STDDEV_SAMP(total_events::DOUBLE) OVER w AS hist_sd
FROM pw
WINDOW w AS (PARTITION BY region ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PAYMENT_ANOMALIES_SQL = f"""
WITH h AS (
  SELECT pw.*, COUNT(total_events) OVER w AS n,
         AVG(total_events::DOUBLE) OVER w AS m, STDDEV_SAMP(total_events::DOUBLE) OVER w AS s
  FROM ({PAYMENT_WINDOW_SQL}) pw
  WINDOW w AS (PARTITION BY region ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT region, window_start, total_events, failures, total_revenue,
       CASE WHEN n >= 5 THEN abs(total_events - m) > 1.9599639845400536 * s + 1e-9 END AS is_anomaly,
       CASE WHEN n >= 5 THEN m END AS expected,
       CASE WHEN n >= 5 THEN m - 1.9599639845400536 * s END AS lower,
       CASE WHEN n >= 5 THEN m + 1.9599639845400536 * s END AS upper,
       n AS training_size
FROM h
"""

ANOMALY_EXPLANATIONS_SQL = f"""
SELECT region, window_start, failures, total_events,
       'Anomaly detected in ' || region || ' with ' || failures::VARCHAR
       || ' failures out of ' || total_events::VARCHAR AS explanation
FROM ({PAYMENT_ANOMALIES_SQL}) a
WHERE is_anomaly
"""

MULTI_METRIC_ANOMALIES_SQL = f"""
WITH r AS (
  SELECT pw.*, failures::DOUBLE / total_events AS failure_rate, total_revenue::DOUBLE AS rev
  FROM ({PAYMENT_WINDOW_SQL}) pw
), h AS (
  SELECT r.*,
    COUNT(total_events) OVER w AS cn, AVG(total_events::DOUBLE) OVER w AS cm, STDDEV_SAMP(total_events::DOUBLE) OVER w AS cs,
    COUNT(failure_rate) OVER w AS fn, AVG(failure_rate) OVER w AS fm, STDDEV_SAMP(failure_rate) OVER w AS fs,
    COUNT(rev) OVER w AS vn, AVG(rev) OVER w AS vm, STDDEV_SAMP(rev) OVER w AS vs
  FROM r
  WINDOW w AS (PARTITION BY region ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT region, window_start, total_events, failures, total_revenue, failure_rate,
  CASE WHEN cn >= 5 THEN abs(total_events - cm) > 1.9599639845400536 * cs + 1e-9 END AS count_anomaly,
  CASE WHEN fn >= 5 AND failure_rate IS NOT NULL THEN abs(failure_rate - fm) > 1.9599639845400536 * fs + 1e-9 END AS rate_anomaly,
  CASE WHEN vn >= 5 AND rev IS NOT NULL THEN abs(rev - vm) > 1.9599639845400536 * vs + 1e-9 END AS revenue_anomaly,
  CASE WHEN cn >= 5 THEN cm END AS count_expected
FROM h
"""

RECOVERY_ACTIONS_SQL = f"""
SELECT region, window_start,
  CASE WHEN total_events >= 5 AND failure_rate >= 0.25 THEN 'throttle_region'
       WHEN coalesce(count_anomaly AND total_events > count_expected AND revenue_anomaly, false) THEN 'fraud_suspected'
       ELSE 'log_and_monitor' END AS action
FROM ({MULTI_METRIC_ANOMALIES_SQL}) m
"""

TOPIC_REPLAY_DEDUP_SQL = """
SELECT topic, "partition", "offset",
       (array_agg(record_key ORDER BY record_ts))[1] AS record_key,
       (array_agg(record_value ORDER BY record_ts))[1] AS record_value,
       min(record_ts) AS record_ts
FROM (SELECT * FROM topic_records) GROUP BY ALL
"""

TO_REGIONAL_EVENTS_SQL = """
SELECT event_id,
       CASE status WHEN 'DECLINED' THEN 'payment_failed' WHEN 'APPROVED' THEN 'payment_succeeded'
                   WHEN 'PENDING' THEN 'payment_pending' END AS event_type,
       user_id, country AS region, amount, epoch_ms(event_ts) AS event_time
FROM payments
"""

REGIONAL_WINDOWS_FROM_LANDING_SQL = f"""
SELECT region, make_timestamp((event_time // 300000) * 300000 * 1000) AS window_start,
       COUNT(*)::BIGINT AS total_events,
       (COUNT(*) FILTER (WHERE event_type = 'payment_failed'))::BIGINT AS failures,
       SUM(amount)::DECIMAL(22,2) AS total_revenue
FROM ({TO_REGIONAL_EVENTS_SQL}) e GROUP BY ALL
"""

REGIONAL_ALERT_BACKFILL_SQL = f"""
SELECT e.region, e.window_start, e.total_events, e.failures, e.explanation, a.action
FROM ({ANOMALY_EXPLANATIONS_SQL}) e
LEFT JOIN ({RECOVERY_ACTIONS_SQL}) a ON e.region IS NOT DISTINCT FROM a.region AND e.window_start = a.window_start
"""
