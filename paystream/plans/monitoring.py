"""Jobs that watch merchants over hours, and the explanations of their alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.functions.columns import decline_reason_code
from paystream.operators import alerts as A
from paystream.operators import health as H
from paystream.operators import merchant as M
from paystream.operators import prompts as P
from paystream.operators import rolling as R
from paystream.plans.merchant import MERCHANT_WINDOWS_SQL, STORED_ALERT_FIRST_WINS_SQL, merchant_alerts_explained
from paystream.plans.tables import read_table
from paystream.session import run_dir
from paystream.sources import bucketed_store as B
from paystream.sources import lookup as K


def decline_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose decline rate creeps up over hours."""
    return H.decline_drift(M.merchant_windows(read_table(spark, tables_dir, "payments")))


def merchant_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants whose payments stopped although many were due."""
    return H.merchant_outages(M.merchant_windows(read_table(spark, tables_dir, "payments")))


def compromised_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that users visited unusually often before fraud was suspected."""
    return H.compromised_merchants(read_table(spark, tables_dir, "payments"), decline_reason_code(F.col("decline_reason")))


def rolling_amount_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly amount thresholds, derived from stored summaries alone."""
    path = f"{run_dir(spark, 'hourly-amounts')}/summaries"
    R.hourly_amounts(read_table(spark, tables_dir, "payments")).write.parquet(path)
    return R.rolling_thresholds(spark.read.parquet(path))


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how long alerts took to be explained; replays of the store don't count."""
    return P.alert_latency(A.first_stored(read_table(spark, tables_dir, "alert_store")))


def merchant_time_lookup(spark: SparkSession, tables_dir: str, merchant_id: str = "M-4417", from_ts: datetime = datetime(2026, 3, 2, 14), to_ts: datetime = datetime(2026, 3, 2, 15)) -> DataFrame:
    """One merchant's payments in a time range, from a copy laid out for both.

    The number of files read and of all files is stored beside the copy.
    """
    path = f"{run_dir(spark, 'lookup')}/copy"
    K.write_lookup_copy(read_table(spark, tables_dir, "payments"), path)
    found, read, files = K.lookup(spark, path, merchant_id, from_ts, to_ts)
    spark.createDataFrame([(merchant_id, from_ts, to_ts, read, files)], "merchant_id string, from_ts timestamp_ntz, to_ts timestamp_ntz, files_read int, files int").write.parquet(f"{path}/reads")
    return found


def unexplained_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant alerts without a stored explanation, looked up without moving the store."""
    folder = run_dir(spark, "explained_alerts")
    table = folder.rpartition("/")[2].replace("-", "_")
    B.append_bucketed(read_table(spark, tables_dir, "alert_store"), table, f"{folder}/rows")
    return B.not_stored(merchant_alerts_explained(spark, tables_dir), table)


MERCHANT_OUTAGES_SQL = f"""
WITH w AS ({MERCHANT_WINDOWS_SQL}), s AS (
  SELECT merchant_id, window_start, lead(window_start) OVER (PARTITION BY merchant_id ORDER BY window_start) AS silent_until,
         sum(txn_count) OVER (PARTITION BY merchant_id ORDER BY window_start RANGE BETWEEN INTERVAL 59 MINUTE PRECEDING AND CURRENT ROW)::BIGINT AS hour_count
  FROM w
), m AS (
  SELECT *, date_diff('minute', window_start, coalesce(silent_until, (SELECT max(window_start) + INTERVAL 1 MINUTE FROM w))) - 1 AS silent_minutes FROM s
)
SELECT merchant_id, window_start + INTERVAL 1 MINUTE AS silent_from, silent_until, silent_minutes, hour_count,
       hour_count * least(silent_minutes, 60) / 60.0::DOUBLE AS expected_missed
FROM m WHERE silent_minutes >= 5 AND hour_count * least(silent_minutes, 60) >= 600
"""

COMPROMISED_MERCHANTS_SQL = """
WITH fraud AS (
  SELECT user_id, min(event_ts) AS fraud_at FROM payments
  WHERE status = 'DECLINED' AND lower(trim(decline_reason, ' ' || chr(9))) = 'fraud_suspected' GROUP BY ALL
), m AS (
  SELECT merchant_id, count(DISTINCT p.user_id) AS customers, count(DISTINCT CASE WHEN event_ts < fraud_at THEN p.user_id END) AS victims
  FROM payments p LEFT JOIN fraud f ON p.user_id = f.user_id GROUP BY ALL
)
SELECT *, CASE WHEN sum(victims) OVER () > 0 THEN (victims / customers::DOUBLE) / (sum(victims) OVER () / (sum(customers) OVER ())::DOUBLE) END AS lift FROM m
"""

ALERT_LATENCY_SQL = f"""
WITH d AS (SELECT date_trunc('hour', window_start) AS hour_start, date_diff('microsecond', window_start, explained_at) / 1e6 AS delay FROM ({STORED_ALERT_FIRST_WINS_SQL}))
SELECT hour_start, count(*) AS alerts, count(*) FILTER (delay < 90) AS within_target, median(delay) AS median_seconds, max(delay) AS max_seconds FROM d GROUP BY ALL
"""

MERCHANT_TIME_LOOKUP_SQL = """
SELECT * FROM payments WHERE merchant_id = 'M-4417' AND event_ts >= TIMESTAMP '2026-03-02 14:00:00' AND event_ts < TIMESTAMP '2026-03-02 15:00:00'
"""
