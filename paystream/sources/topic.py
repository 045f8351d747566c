"""The payment-event topic: replay removal and decoding of record values.

A topic record is identified by (topic, partition, offset). After a replay a
reader lists the same record again with a later ``record_ts``; every job
counts each record once. ``record_value`` is JSON text with ``event_type``,
``user_id``, ``region``, ``amount`` and ``event_time`` (epoch milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.functions.columns import ms_to_ntz, parse_amount
from paystream.sources.staged import whole_json

RECORD_KEY = ["topic", "partition", "offset"]

# Fields of a regional payment event. The amount keeps its written form until
# it is cast; only a whole JSON number is read as event_time.
EVENT_VALUE_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

# Epoch milliseconds of the years 1 to 9999, for which Spark has timestamps.
FIRST_EVENT_TIME, LAST_EVENT_TIME = -62_135_596_800_000, 253_402_300_799_999

EVENT_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "event_type",
    "user_id",
    "region",
    "amount",
    "event_time",
    "event_ts",
]


def dedup_topic_records(records: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once, with its earliest record_ts.

    One hash aggregate with a map-side partial step: replays are rare, so
    the partial step removes most duplicates before the shuffle, and keys
    are spread evenly because offsets are unique within a partition.
    """
    first = F.min_by(F.struct("record_key", "record_value", "record_ts"), "record_ts")
    return (
        records.groupBy(*RECORD_KEY)
        .agg(first.alias("r"))
        .select(*RECORD_KEY, "r.record_key", "r.record_value", "r.record_ts")
    )


def _parsed(records: DataFrame) -> DataFrame:
    value = whole_json(F.col("record_value"), EVENT_VALUE_SCHEMA)
    return records.select(*RECORD_KEY, "record_value", value.alias("v"))


def _decodable(v_event_time) -> F.Column:
    return F.coalesce(v_event_time.between(FIRST_EVENT_TIME, LAST_EVENT_TIME), F.lit(False))


def decode_events(records: DataFrame) -> DataFrame:
    """Decode deduplicated topic records into typed regional events.

    Records whose value is NULL, not one JSON object or without an integer
    ``event_time`` up to the year 9999 are dropped (see :func:`undecodable_records`). Text is
    kept as written; ``amount`` becomes decimal(12,2), NULL when it is not
    numeric.
    """
    p = _parsed(records)
    ms = F.col("v.event_time")
    return p.where(_decodable(F.col("v.event_time"))).select(
        "topic",
        "partition",
        "offset",
        F.col("v.event_type").alias("event_type"),
        F.col("v.user_id").alias("user_id"),
        F.col("v.region").alias("region"),
        parse_amount(F.col("v.amount")).alias("amount"),
        ms.alias("event_time"),
        ms_to_ntz(ms).alias("event_ts"),
    )


def undecodable_records(records: DataFrame) -> DataFrame:
    """The quarantine side of :func:`decode_events`: records it drops, raw."""
    p = _parsed(records)
    bad = F.col("v").isNull() | ~_decodable(F.col("v.event_time"))
    return p.where(bad).select(*RECORD_KEY, "record_value")


def with_events(records: DataFrame) -> DataFrame:
    """Every record with the columns of its event, which are NULL unless ``decodable``."""
    value = whole_json(F.col("record_value"), EVENT_VALUE_SCHEMA)
    ms, ok = F.col("v.event_time"), F.col("decodable")
    event = {"event_type": F.col("v.event_type"), "user_id": F.col("v.user_id"), "region": F.col("v.region"), "amount": parse_amount(F.col("v.amount")),
             "event_time": ms, "event_ts": ms_to_ntz(F.when(ok, ms))}
    return records.withColumn("v", value).withColumn("decodable", _decodable(ms)).withColumns({n: F.when(ok, c) for n, c in event.items()}).drop("v")


def first_readable(records: DataFrame) -> DataFrame:
    """One listing per (topic, partition, offset) for decoding: the earliest
    one with a value, or the earliest one when no listing has a value. A
    replay can thus repair a record first received without its value."""
    order = F.struct(F.col("record_value").isNull(), F.col("record_ts"))
    first = F.min_by(F.struct("record_key", "record_value", "record_ts"), order)
    return (
        records.groupBy(*RECORD_KEY)
        .agg(first.alias("r"))
        .select(*RECORD_KEY, "r.record_key", "r.record_value", "r.record_ts")
    )


def decode_topic_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay removal then decoding; returns (events, quarantine)."""
    unique = first_readable(records)
    return decode_events(unique), undecodable_records(unique)
