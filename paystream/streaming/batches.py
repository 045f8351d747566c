"""Micro-batch building blocks: sinks, and running a query over what is
available now.

A query that writes several kinds of rows writes them to one folder, partitioned
by ``kind``. Spark's file sink commits a micro-batch as a whole, so whoever reads
one kind of a batch finds the others as well, and each row once.

A ``foreachBatch`` function may run again for the same batch id after a
failure. Its writes are keyed by the batch id and replace what an
earlier attempt of that batch wrote, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"
KIND = "kind"


def start_query(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.

    Without ``every`` the query reads every input available now and then
    stops (see :func:`finish`); the checkpoint records what was read, so the
    next run resumes after it. With ``every`` (for example ``"1 minute"``)
    the query keeps running, starting a micro-batch at that interval.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    return writer.trigger(availableNow=True).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for queries started over the available input; independent
    queries started together run side by side."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception():
            raise RuntimeError(str(query.exception()))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run one query over every input available now, then stop."""
    finish([start_query(writer, checkpoint)])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder of that batch, replacing
    an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a batch sink, without the batch column."""
    from paystream.sources.landing import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def start_kinds(rows: DataFrame, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a query that writes rows of several kinds, each once."""
    return start_query(rows.writeStream.format("parquet").partitionBy(KIND).option("path", path).outputMode("append"), checkpoint, every)


def _kind(rows: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    return rows.where(F.col(KIND) == kind).select(*schema.fieldNames())


def _with_kind(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(KIND, T.StringType())])


def read_kind(spark: SparkSession, path: str, kind: str, schema: T.StructType) -> DataFrame:
    """The rows of one kind written so far."""
    from paystream.sources.landing import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _kind(spark.read.schema(_with_kind(schema)).parquet(path), kind, schema)


def stream_kind(spark: SparkSession, path: str, kind: str, schema: T.StructType) -> DataFrame:
    """The rows of one kind as a stream."""
    return _kind(spark.readStream.schema(_with_kind(schema)).parquet(path), kind, schema)
