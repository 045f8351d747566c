"""Ingestion jobs: staged files into the landing table, and the landing
table's layouts.

Jobs that write tables write them under a fresh folder of the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paystream.operators.freshness import ingest_delay_profile
from paystream.plans.tables import read_table
from paystream.session import run_dir
from paystream.sources import landing as L
from paystream.sources import staged as S

# Default event-time range of the range-read job: [from, to).
DEFAULT_RANGE = (datetime(2026, 3, 2, 14, 0, 0), datetime(2026, 3, 2, 14, 30, 0))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_files")


def staged_array_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of JSON-array files, one row per element, cast to landing types."""
    return S.typed_records(S.raw_records(_staged(spark, tables_dir), ("json_array",)))


def staged_line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of JSON-lines files, one row per parsable line."""
    return S.typed_records(S.raw_records(_staged(spark, tables_dir), ("json_lines",)))


def staged_typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable record of both formats, cast without rejecting."""
    return S.typed_records(S.raw_records(_staged(spark, tables_dir)))


def staged_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the landing table would refuse, with all its reasons."""
    return S.refused_records(S.raw_records(_staged(spark, tables_dir)))


def staged_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.file_load_report(_staged(spark, tables_dir))


class LandingZone:
    """Folders of one landing table: rows, refused records, load log."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.rejects = f"{self.root}/rejects"
        self.log = f"{self.root}/load_log"

    def work(self, tag: str) -> str:
        return f"{self.root}/work/{tag}"


def load_staged(spark: SparkSession, staged: DataFrame, zone: LandingZone, tag: str, loaded_at: datetime | None = None) -> int:
    """One ``copy_into`` run into a landing zone; returns rows loaded."""
    return L.copy_into(spark, staged, zone.landing, zone.rejects, zone.log, zone.work(tag), loaded_at)


def staged_copy_into(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all staged files, run the load a second time (which finds every
    file in the load log and adds nothing), and return the landing table."""
    zone = LandingZone(run_dir(spark, "copy-into"))
    staged = _staged(spark, tables_dir)
    load_staged(spark, staged, zone, "run-1")
    added = load_staged(spark, staged, zone, "run-2")
    if added:
        raise RuntimeError(f"second load over the same files added {added} rows")
    return L.read_landing(spark, zone.landing)


def landing_table(spark: SparkSession, tables_dir: str, database: str = "paystream") -> DataFrame:
    """Create or replace the typed landing table from the raw payments."""
    root = run_dir(spark, "landing-table")
    rows = read_table(spark, tables_dir, "payments")
    return L.create_landing_table(spark, rows, database, "raw_payments", root)


def clustered_range_scan(spark: SparkSession, tables_dir: str, from_ts: datetime = DEFAULT_RANGE[0], to_ts: datetime = DEFAULT_RANGE[1]) -> DataFrame:
    """Write a copy partitioned by event date and read one event-time range."""
    path = f"{run_dir(spark, 'clustered')}/payments"
    L.write_clustered_copy(read_table(spark, tables_dir, "payments"), path)
    return L.read_event_range(spark, path, from_ts, to_ts)


def deduplicated_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing table reduced to each payment's first delivery."""
    path = f"{run_dir(spark, 'dedup')}/payments"
    L.first_delivery(read_table(spark, tables_dir, "payments")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour, how many payments land later than the watermark
    delay, 5 minutes and 1 hour."""
    return ingest_delay_profile(read_table(spark, tables_dir, "payments"))


# Reference SQL (DuckDB dialect) stating what the staged-file readers
# return, used by the tests to check the DataFrame code independently.
_STAGED_RAW_SQL = """
WITH files AS (
  SELECT file_name, arg_min(file_format, staged_at) AS file_format, arg_min(content, staged_at) AS content
  FROM staged_files GROUP BY ALL
), arr AS (
  SELECT file_name, file_format,
         CASE WHEN json_valid(content) AND json_type(content) = 'ARRAY' THEN CAST(content AS JSON) END AS j
  FROM files WHERE file_format = 'json_array'
), arr_rec AS (
  SELECT file_name, file_format, i AS record_index, false AS corrupt, json_extract(j, '$[' || i || ']') AS r
  FROM arr, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE j IS NOT NULL
  UNION ALL
  SELECT file_name, file_format, NULL, true, NULL FROM arr WHERE j IS NULL
), lines AS (
  SELECT file_name, file_format,
         list_filter(regexp_split_to_array(content, '\\r?\\n'), lambda x: trim(x) <> '') AS ls
  FROM files WHERE file_format = 'json_lines'
), line_rec AS (
  SELECT file_name, file_format, (i - 1)::BIGINT AS record_index,
         NOT (json_valid(ls[i]) AND json_type(ls[i]) = 'OBJECT') AS corrupt,
         CASE WHEN json_valid(ls[i]) AND json_type(ls[i]) = 'OBJECT' THEN CAST(ls[i] AS JSON) END AS r
  FROM lines, range(1, len(ls) + 1) t(i)
), recs AS (SELECT * FROM arr_rec UNION ALL SELECT * FROM line_rec)
SELECT file_name, file_format, record_index, corrupt,
  json_extract_string(r, '$.event_id') AS event_id, json_extract_string(r, '$.event_ts') AS event_ts,
  json_extract_string(r, '$.user_id') AS user_id, json_extract_string(r, '$.merchant_id') AS merchant_id,
  json_extract_string(r, '$.merchant_category') AS merchant_category, json_extract_string(r, '$.amount') AS amount,
  json_extract_string(r, '$.currency') AS currency, json_extract_string(r, '$.country') AS country,
  json_extract_string(r, '$.city') AS city, json_extract_string(r, '$.lat') AS lat, json_extract_string(r, '$.lon') AS lon,
  json_extract_string(r, '$.payment_method') AS payment_method, json_extract_string(r, '$.status') AS status,
  json_extract_string(r, '$.decline_reason') AS decline_reason
FROM recs
"""

# ISO-8601 text as UTC wall time whatever the session zone: text without an
# offset is taken as UTC.
_UTC_TS = """timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim(event_ts), '(Z|[+-][0-9][0-9]:?[0-9][0-9])$')
  THEN trim(event_ts) ELSE trim(event_ts) || '+00:00' END AS TIMESTAMPTZ))"""

_STAGED_TYPED_SELECT = f"""
SELECT file_name, event_id,
  {_UTC_TS} AS event_ts,
  user_id, merchant_id, merchant_category, TRY_CAST(trim(amount) AS DECIMAL(12,2)) AS amount,
  currency, country, city, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lon AS DOUBLE) AS lon,
  payment_method, status, decline_reason
"""

TYPED_PROJECTION_SQL = f"{_STAGED_TYPED_SELECT} FROM ({_STAGED_RAW_SQL}) x WHERE NOT corrupt"
READ_JSON_ARRAY_SQL = f"{TYPED_PROJECTION_SQL} AND file_format = 'json_array'"
READ_JSON_LINES_SQL = f"{TYPED_PROJECTION_SQL} AND file_format = 'json_lines'"

_STAGED_REASONS_SQL = f"""
SELECT x.*, CASE
  WHEN corrupt AND record_index IS NULL THEN ['corrupt_file']
  WHEN corrupt THEN ['corrupt_record']
  ELSE list_sort(list_filter([
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN event_ts IS NULL THEN 'missing_event_ts' END,
    CASE WHEN event_ts IS NOT NULL AND {_UTC_TS} IS NULL THEN 'bad_event_ts' END,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN merchant_id IS NULL THEN 'missing_merchant_id' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN amount IS NOT NULL AND TRY_CAST(trim(amount) AS DECIMAL(12,2)) IS NULL THEN 'bad_amount' END,
    CASE WHEN currency IS NULL THEN 'missing_currency' END,
    CASE WHEN length(currency) > 3 THEN 'bad_currency' END,
    CASE WHEN length(country) > 2 THEN 'bad_country' END], lambda c: c IS NOT NULL)) END AS reasons
FROM ({_STAGED_RAW_SQL}) x
"""

VALIDATE_PAYMENTS_SQL = f"SELECT file_name, record_index, reasons FROM ({_STAGED_REASONS_SQL}) v WHERE len(reasons) > 0"

COPY_INTO_SQL = f"""
SELECT event_id, event_ts, user_id, merchant_id, merchant_category, amount, currency, country, city, lat, lon,
       payment_method, status, decline_reason
FROM ({_STAGED_TYPED_SELECT} FROM ({_STAGED_REASONS_SQL}) v WHERE len(reasons) = 0) t
"""

FILE_LOAD_REPORT_SQL = f"""
WITH v AS ({_STAGED_REASONS_SQL}),
c AS (SELECT file_name,
        COUNT(*) FILTER (WHERE NOT corrupt)::BIGINT AS records_read,
        COUNT(*) FILTER (WHERE len(reasons) = 0)::BIGINT AS rows_loaded,
        COUNT(*) FILTER (WHERE len(reasons) > 0 AND record_index IS NOT NULL)::BIGINT AS rows_refused,
        bool_or(corrupt AND record_index IS NULL) AS corrupt_file
      FROM v GROUP BY ALL),
f AS (SELECT file_name, arg_min(file_format, staged_at) AS file_format FROM staged_files GROUP BY ALL)
SELECT f.file_name, f.file_format, coalesce(records_read, 0) AS records_read, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(rows_refused, 0) AS rows_refused,
       CASE WHEN coalesce(corrupt_file, false) OR (coalesce(rows_loaded, 0) = 0 AND coalesce(rows_refused, 0) > 0) THEN 'load_failed'
            WHEN rows_loaded > 0 AND rows_refused > 0 THEN 'partially_loaded' ELSE 'loaded' END AS status
FROM f LEFT JOIN c USING (file_name)
"""

DEDUP_PAYMENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at ASC NULLS LAST,
      event_ts ASC NULLS FIRST, user_id ASC NULLS FIRST, merchant_id ASC NULLS FIRST,
      merchant_category ASC NULLS FIRST, amount ASC NULLS FIRST, currency ASC NULLS FIRST,
      country ASC NULLS FIRST, city ASC NULLS FIRST, lat ASC NULLS FIRST, lon ASC NULLS FIRST,
      payment_method ASC NULLS FIRST, status ASC NULLS FIRST, decline_reason ASC NULLS FIRST) AS rn
  FROM payments) WHERE rn = 1
"""

CLUSTERED_RANGE_SCAN_SQL = """
SELECT * FROM payments
WHERE event_ts >= TIMESTAMP '2026-03-02 14:00:00' AND event_ts < TIMESTAMP '2026-03-02 14:30:00'
"""

LANDING_TABLE_SQL = "SELECT * FROM payments"


INGEST_DELAY_PROFILE_SQL = """
WITH d AS (SELECT date_trunc('hour', event_ts) AS event_hour, epoch_us(ingested_at) - epoch_us(event_ts) AS delay FROM payments)
SELECT event_hour, COUNT(*)::BIGINT AS payments, COUNT(delay)::BIGINT AS with_ingest_time,
       (COUNT(*) FILTER (WHERE delay > 10000000))::BIGINT AS late_10s,
       (COUNT(*) FILTER (WHERE delay > 300000000))::BIGINT AS late_300s,
       (COUNT(*) FILTER (WHERE delay > 3600000000))::BIGINT AS late_3600s,
       max(delay) / 1e6 AS max_delay_seconds
FROM d GROUP BY ALL
"""
