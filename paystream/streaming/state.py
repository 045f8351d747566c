"""Stateful steps whose state and timers Spark keeps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Parts that judge late rows side by side. A query's checkpoint depends on it.
PARTS = 16

#: Partitions of a stateful query at least, for clusters whose executors are still to come.
MIN_STATE_PARTITIONS = 8

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of queries started from now on in RocksDB, which the steps here need.

    A micro-batch commits its changes only, not a snapshot of the whole state."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give the stateful queries started within as many partitions as there are cores.

    Every micro-batch opens and commits the state of each partition, with or without
    rows, so partitions beyond the cores only add to its time. A query keeps the number
    that it first started with. A lower number of shuffle partitions set by the user holds.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def to_bytes(rows: pa.Table) -> bytes:
    """Rows as compressed Arrow data."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    """The rows of :func:`to_bytes`."""
    return pa.ipc.open_stream(data).read_all()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the rows of each Arrow batch into one, with the first time that is due.

    Rows without such a time are never late. They are left out only here, as Spark would
    move a filter ahead of the watermark, which all rows advance."""
    for batch in batches:
        batch = batch.filter(pc.is_valid(batch["due_ms"]))
        if batch.num_rows:
            rows = to_bytes(pa.Table.from_batches([batch]))
            yield pa.RecordBatch.from_pydict({"part": [crc32(rows) % PARTS], "due_ms": [pc.min(batch["due_ms"]).as_py()], "rows": [rows]}, _PACKED)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that were packed into the only column."""
    for batch in batches:
        for rows in batch.column(0):
            yield from from_bytes(rows.as_py()).to_batches()


_PACKED = pa.schema([("part", pa.int64()), ("due_ms", pa.int64()), ("rows", pa.binary())])


class _LateRows(StatefulProcessor):
    """Passes on the rows that other steps of the query leave out as late.

    In a micro-batch Spark leaves out what the watermark of the micro-batch before
    had passed. That watermark is kept here, by a timer that runs out whenever the
    watermark moves. Rows come packed, and a pack with nothing due stays closed.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.mark = handle.getValueState("mark", "ms long")

    def _move(self, mark_ms: int) -> None:
        self.mark.update((mark_ms,))
        self.handle.registerTimer(mark_ms + 1)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._move(timerValues.getCurrentWatermarkInMs())

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        mark = self.mark.get()[0]
        for packs in rows:
            for pack in packs["rows"][(packs["due_ms"] <= mark) & (mark > 0)]:
                given = from_bytes(pack)
                late = given.filter(pc.less_equal(given["due_ms"], mark))
                lateness = pc.subtract(pa.scalar(mark), late["due_ms"])
                frame = late.drop_columns("due_ms").append_column("lateness_ms", lateness).to_pandas(integer_object_nulls=True)
                yield frame.astype(object).where(frame.notna(), None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._move(timerValues.getCurrentWatermarkInMs())
        return iter([])

    def close(self) -> None:
        pass


def late_rows(rows: DataFrame, due_ms: Column, columns: dict[str, Column]) -> DataFrame:
    """The rows of a watermarked stream that came when their time ``due_ms`` had passed.

    In the same query, a windowed aggregate leaves out exactly these rows if due_ms
    is the end of a row's window, and other steps if it is the row's own time.
    ``lateness_ms`` is how long the time had passed. The watermarked column must
    not be among ``columns``, as Spark would filter late rows before this step.
    """
    spark = rows.sparkSession
    given = rows.select(due_ms.alias("due_ms"), *[c.alias(n) for n, c in columns.items()])
    schema = T.StructType([f for f in given.schema if f.name != "due_ms"] + [T.StructField("lateness_ms", T.LongType())])
    packed = given.mapInArrow(_packed, "part long, due_ms long, rows binary")
    # every part knows the watermark from the first micro-batch on, also without rows
    start = spark.range(PARTS).select(F.col("id").alias("part"), F.lit(0).alias("start")).groupBy("part")
    return packed.groupBy("part").transformWithStateInPandas(_LateRows(), schema, "append", "EventTime", initialState=start)


#: Records of a topic partition whose offsets share a state.
BLOCK = 4096


_BLOCK_KEY = ["topic", "partition", "block"]


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the records of each block of offsets in an Arrow batch into one row."""
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch]).sort_by([(name, "ascending") for name in _BLOCK_KEY])
            sizes = rows.group_by(_BLOCK_KEY, use_threads=False).aggregate([([], "count_all")])
            ends = np.cumsum(sizes["count_all"].to_numpy())
            packs = [to_bytes(rows.slice(end - size, size).drop_columns("block")) for end, size in zip(ends, sizes["count_all"].to_pylist())]
            yield from sizes.select(_BLOCK_KEY).append_column("rows", pa.array(packs, pa.binary())).to_batches()


class _FirstArrivals(StatefulProcessor):
    """Marks which records of a block of offsets are new.

    Every offset keeps two bits for good: whether it was seen, and whether it had
    a value. The times of first arrivals are kept until the watermark passes them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "bits binary")
        self.recent = handle.getValueState("recent", "arrivals binary")

    def _arrivals(self, mark_ms: int) -> np.ndarray:
        """Place and time of each first arrival that the watermark has not passed."""
        kept = np.frombuffer(self.recent.get()[0], np.int64).reshape(-1, 2) if self.recent.exists() else np.empty((0, 2), np.int64)
        return kept[kept[:, 1] >= mark_ms * 1000]

    def _remember(self, arrivals: np.ndarray) -> None:
        if len(arrivals):
            self.recent.update((arrivals.tobytes(),))
            self.handle.registerTimer(int(arrivals[:, 1].max()) // 1000 + 1)
        else:
            self.recent.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        records = pa.concat_tables(from_bytes(pack) for packs in rows for pack in packs["rows"])
        batch = pd.DataFrame({"place": records["offset"].to_numpy() % BLOCK, "record_us": records["record_us"].to_numpy(),
                              "empty": records["record_value"].is_null().to_numpy()})
        arrivals = self._arrivals(timerValues.getCurrentWatermarkInMs())
        batch = batch.sort_values("record_us", kind="stable")
        first = batch.drop_duplicates("place")
        first = first[~first["place"].isin(arrivals[:, 0])]
        self._remember(np.concatenate([arrivals, first[["place", "record_us"]].to_numpy(np.int64)]))
        bits = np.unpackbits(np.frombuffer(self.seen.get()[0], np.uint8)).reshape(2, BLOCK) if self.seen.exists() else np.zeros((2, BLOCK), np.uint8)
        readable = batch.sort_values("empty", kind="stable").drop_duplicates("place")
        place, empty = readable["place"].to_numpy(), readable["empty"].to_numpy()
        # a record first received without a value is read again when a replay brings the value
        new = (bits[0][place] == 0) | (~empty & (bits[1][place] == 0))
        bits[0][place], bits[1][place] = 1, bits[1][place] | ~empty
        self.seen.update((np.packbits(bits).tobytes(),))
        found = [records.take(picked.index.to_numpy()).append_column("first", pa.array([mark] * len(picked), pa.bool_()))
                 for picked, mark in ((first, True), (readable[new], False))]
        yield pd.DataFrame({"rows": [to_bytes(pa.concat_tables(found))]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._remember(self._arrivals(timerValues.getCurrentWatermarkInMs()))
        return iter([])

    def close(self) -> None:
        pass


def first_arrivals(records: DataFrame, horizon: str) -> DataFrame:
    """The topic records that a reader has not received before.

    Rows with ``first`` are the earliest listings of records not received within
    the ``horizon`` of record time. The others are to be decoded: each record
    once, however late it repeats, and once more if only a replay has its value.
    """
    given = records.withWatermark("record_ts", horizon).select(
        "topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block"), "offset", "record_key", "record_value", F.coalesce(F.unix_micros("record_ts"), F.lit(0)).alias("record_us"))
    schema = "topic string, partition int, offset long, record_key string, record_value string, record_us long, first boolean"
    # a block's records meet before they are packed, in whatever order they come
    packed = given.repartition(*_BLOCK_KEY).mapInArrow(_packed_blocks, "topic string, partition int, block long, rows binary")
    found = packed.groupBy(*_BLOCK_KEY).transformWithStateInPandas(_FirstArrivals(), "rows binary", "append", "EventTime").mapInArrow(_unpacked, schema)
    return found.withColumn("record_ts", F.timestamp_micros("record_us")).drop("record_us")
