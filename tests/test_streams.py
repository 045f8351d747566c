"""Streaming chains against their batch definitions.

A one-slice replay reads everything as one batch, so nothing is late and
the streams must equal the batch jobs over the windows the final watermark
has closed. A multi-slice replay restarts every query from its checkpoint
per slice; there the streamed windows plus the reported late rows must add
up to the batch windows.
"""

import pytest
from pyspark.sql import functions as F

from paystream.functions.columns import ntz_to_micros
from paystream.plans import streams as S
from tests.conftest import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def same(a, b, rel=1e-6):
    ra, rb = rows(a), rows(b)
    assert len(ra) == len(rb), (len(ra), len(rb))
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= rel * max(1.0, abs(u), abs(v)) + 1e-6, (x, y)
            else:
                assert u == v, (x, y)


def final_mark_us(df, ts="event_ts"):
    top = df.agg(F.max(ntz_to_micros(F.col(ts)))).collect()[0][0]
    return (top // 1000 - 10_000) * 1000


@pytest.fixture(scope="module")
def regional_one(spark, odd):
    return S.regional_streams(spark, odd, slices=1)


@pytest.fixture(scope="module")
def regional_many(spark, sf01):
    return S.regional_streams(spark, sf01, slices=4)


@pytest.fixture(scope="module")
def merchant_one(spark, odd):
    return S.merchant_streams(spark, odd, slices=1)


@pytest.fixture(scope="module")
def merchant_many(spark, sf01):
    return S.merchant_streams(spark, sf01, slices=4)


def closed(df, mark_us, minutes):
    end = ntz_to_micros(F.col("window_start")) + F.lit(minutes * 60_000_000)
    return df.where(end <= F.lit(mark_us))


def test_incremental_load_lands_what_one_bulk_load_lands(spark, odd):
    from paystream.plans import ingest as IP
    from paystream.sources.landing import LANDING_COLUMNS

    cols = [c for c in LANDING_COLUMNS if c != "ingested_at"]
    landed = S.incremental_load(spark, odd, slices=3)
    assert landed.where(F.col("ingested_at").isNull()).count() == 0
    same(landed.select(*cols), IP.staged_copy_into(spark, odd).select(*cols))


def test_change_feed_delivers_every_row_once_per_consumer(spark, odd):
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    delivered = S.append_only_changes(spark, odd, slices=3)
    same(delivered, payments.select(*delivered.columns))


def test_replay_writes_each_row_once(spark, tmp_path):
    from paystream.streaming.replay import ArrivalReplay

    rows = spark.range(100).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("arrival"))
    replay = ArrivalReplay(spark, rows, F.col("arrival"), str(tmp_path), 3)
    assert not list(tmp_path.rglob("*.parquet"))
    seen = []
    for i in range(replay.slices):
        replay.append(i)
        seen.append(spark.read.parquet(replay.source).count())
    assert seen == sorted(set(seen)) and len(seen) == 3
    same(spark.read.parquet(replay.source), rows)


def test_stateful_steps_receive_rows_packed():
    import pyarrow as pa

    from paystream.streaming import state

    due = pa.RecordBatch.from_pydict({"due_ms": list(range(5, 1005)), "event_id": [str(i) for i in range(1000)]})
    pack, = [row for batch in state._packed(iter([due])) for row in batch.to_pylist()]
    assert pack["due_ms"] == 5 and state.from_bytes(pack["rows"]).to_pylist() == due.to_pylist()
    records = pa.RecordBatch.from_pydict({"topic": ["t"] * 6, "partition": pa.array([1, 0] * 3, pa.int32()), "block": [0, 0, 1, 0, 0, 0], "offset": [3, 4, 4096, 5, 1, 6]})
    packs = [row for batch in state._packed_blocks(iter([records])) for row in batch.to_pylist()]
    assert {(p["partition"], p["block"]): sorted(state.from_bytes(p["rows"])["offset"].to_pylist()) for p in packs} == {(0, 0): [4, 5, 6], (1, 0): [1, 3], (1, 1): [4096]}


@pytest.fixture
def many_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def state_sizes(spark, *checkpoints):
    return {row.numPartitions for c in checkpoints for row in spark.read.format("state-metadata").load(c).collect()}
