"""Streaming jobs over the recorded tables.

Each job replays a recorded table into an append-only folder in arrival
order, a few slices at a time, and runs its streaming queries after every
slice with ``availableNow``; every run resumes from the checkpoints of the
previous one, as a restarted job would. The jobs return what the streaming
sinks hold at the end.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.plans.tables import read_table
from paystream.session import run_dir
from paystream.operators import merchant as M
from paystream.sources.alert_store import ExplanationStore
from paystream.sources import landing as L
from paystream.streaming import ingest as IS
from paystream.streaming import merchant as MS
from paystream.streaming import regional as RS
from paystream.streaming.batches import finish
from paystream.streaming.corrected import CorrectedWindows
from paystream.streaming.replay import ArrivalReplay

# Arrival slices of a replayed table; each slice is one or more micro-batches.
REPLAY_SLICES = 3


def regional_streams(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES, sinks: tuple[str, ...] | None = None) -> RS.RegionalStreamFolders:
    """Replay the topic in record_ts order through the regional streams:
    all hops, or only those that the named ``sinks`` depend on."""
    root = run_dir(spark, "regional-stream")
    records = read_table(spark, tables_dir, "topic_records")
    replay = ArrivalReplay(spark, records, F.unix_micros("record_ts"), f"{root}/replay", slices)
    folders = RS.RegionalStreamFolders(f"{root}/streams")
    for i in range(replay.slices):
        replay.append(i)
        RS.run_regional_streams(spark, replay.stream(), folders, sinks)
    return folders


def stream_decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("events",)), "events")


def stream_deduplicated_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("dedup",)), "dedup")


def stream_regional_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("windows",)), "windows")


def stream_regional_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("late",)), "late")


def stream_regional_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("scored",)), "scored").select(
        "region", "window_start", "total_events", "failures", "total_revenue",
        "is_anomaly", "expected", "lower", "upper", "training_size",
    )


def stream_regional_multi_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("scored",)), "scored").select(
        "region", "window_start", "total_events", "failures", "total_revenue", "failure_rate",
        "count_anomaly", "rate_anomaly", "revenue_anomaly", "count_expected",
    )


def stream_regional_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("explanations",)), "explanations")


def stream_regional_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.read_sink(spark, regional_streams(spark, tables_dir, sinks=("actions",)), "actions")


def merchant_streams(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES, sinks: tuple[str, ...] | None = None) -> MS.MerchantStreamFolders:
    """Replay the landing table in ingested_at order (NULL last) through the
    merchant queries: all of them, or only those the named ``sinks`` depend
    on. A slice's windows are scored while the next slice's signals are found.
    Amount thresholds are computed once from the whole
    table as history; the explanation store starts as a copy of the stored
    explanations."""
    root = run_dir(spark, "merchant-stream")
    payments = read_table(spark, tables_dir, "payments")
    stored = read_table(spark, tables_dir, "alert_store")
    store = ExplanationStore(spark, f"{root}/store")
    folders = MS.MerchantStreamFolders(f"{root}/streams")

    def history_thresholds() -> DataFrame | None:
        if sinks and not any("outliers" in MS.SINK_PARTS[s][0] for s in sinks):
            return None
        M.amount_thresholds(payments).write.mode("overwrite").parquet(f"{root}/thresholds")
        return spark.read.parquet(f"{root}/thresholds")

    # the history is read for the thresholds and for the first slice side by side
    with ThreadPoolExecutor(1) as beside:
        found = beside.submit(history_thresholds)
        replay = ArrivalReplay(spark, payments, F.unix_micros(F.col("ingested_at").cast("timestamp")), f"{root}/replay", slices)
        store.seed(stored)
        replay.append(0)
        thresholds = found.result()
    scoring = []
    for i in range(replay.slices):
        if i:
            replay.append(i)
        MS.run_signals(spark, replay.stream(), thresholds, folders, sinks)
        finish(scoring)
        scoring = MS.start_scores(spark, folders, store, stored, sinks)
    finish(scoring)
    if sinks and "geo" in sinks:
        # the history is over: a later payment of no one lets the last positions pass the watermark
        last = payments.agg(F.max("event_ts").alias("event_ts")).select(
            (F.col("event_ts") + F.expr("INTERVAL 1 MINUTE")).alias("event_ts"), F.lit(0.0).alias("lat"), F.lit(0.0).alias("lon"), F.lit("").alias("user_id"))
        closing = last.where("event_ts IS NOT NULL").select(*[
            (F.col(f.name) if f.name in last.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in payments.schema])
        closing.write.mode("append").parquet(replay.source)
        MS.run_merchant_streams(spark, replay.stream(), thresholds, folders, store, stored, sinks)
    return folders


def stream_merchant_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("features",)), "features")


def stream_corrected_windows(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Merchant minutes kept right as payments land in ingested_at order (NULL
    last), however late; the stream restarts after every slice."""
    root = run_dir(spark, "corrected-windows")
    payments = read_table(spark, tables_dir, "payments")
    replay = ArrivalReplay(spark, payments, F.unix_micros(F.col("ingested_at").cast("timestamp")), f"{root}/replay", slices)
    for i in range(replay.slices):
        replay.append(i)
        finish([CorrectedWindows(spark, f"{root}/features").start(replay.stream())])
    return CorrectedWindows(spark, f"{root}/features").read()


CORRECTED_WINDOWS_SQL = """
SELECT merchant_id, date_trunc('minute', event_ts) AS window_start,
       count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
       count(*) FILTER (status = 'DECLINED') / count(*)::DOUBLE AS decline_rate,
       sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (ingested_at IS NULL OR ingested_at > date_trunc('minute', event_ts) + INTERVAL 70 SECOND) AS late_count
FROM payments GROUP BY ALL
"""


def stream_merchant_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("late",)), "late")


def stream_zscore_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("scores",)), "scores").select(
        "merchant_id", "window_start", "txn_count", "z_count", "z_amount", "volume_signal", "value_signal"
    )


def stream_decline_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("declines",)), "declines")


def stream_percentile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("outliers",)), "outliers")


def stream_geo_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("geo",)), "geo")


def stream_travel_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located payments that live travel detection leaves out as late."""
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("travel_late",)), "travel_late")


def stream_explained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("alerts",)), "alerts")


def stream_alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MS.read_sink(spark, merchant_streams(spark, tables_dir, sinks=("alert_json",)), "alert_json")


def incremental_load(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Stage the file listings in staged_at order, a slice at a time, and
    load each slice's new files with a restarted incremental load; a last
    run with nothing new must add nothing. Returns the landing rows."""
    root = run_dir(spark, "incremental-load")
    staged = read_table(spark, tables_dir, "staged_files")
    replay = ArrivalReplay(spark, staged, F.unix_micros(F.col("staged_at").cast("timestamp")), f"{root}/stage", slices)
    load = IS.IncrementalLoad(f"{root}/load")
    for i in range(replay.slices):
        replay.append(i)
        load.run(spark, IS.staged_listings(spark, replay.source))
    before = load.landed(spark).count()
    load.run(spark, IS.staged_listings(spark, replay.source))
    after = load.landed(spark).count()
    if after != before:
        raise RuntimeError(f"a run without new files added {after - before} rows")
    return load.landed(spark)


def append_only_changes(spark: SparkSession, tables_dir: str, slices: int = REPLAY_SLICES) -> DataFrame:
    """Append the landing table in ingested_at order, a slice at a time.
    Consumer ``monitor`` reads after every slice, consumer ``audit`` only at
    the end; returns what ``monitor`` received. Both receive every row as
    often as it occurs in the table."""
    root = run_dir(spark, "changes")
    payments = read_table(spark, tables_dir, "payments")
    replay = ArrivalReplay(spark, L.as_landing(payments), F.unix_micros(F.col("ingested_at").cast("timestamp")), f"{root}/table", slices)
    feed = IS.ChangeFeed(spark, replay.source, f"{root}/consumers")
    for i in range(replay.slices):
        replay.append(i)
        feed.read("monitor")
    feed.read("audit")
    feed.read("monitor")
    return feed.delivered("monitor")
