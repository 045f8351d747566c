"""Streaming ingestion: staged files loaded as they arrive, and the landing
table's appended rows delivered to named consumers.

Incremental load: staged file listings arrive as a stream. Every
micro-batch loads the files whose name is not in the load log yet, each
file once even if staged again, with the parsing, casting and validation of
the bulk load. Landing rows, refused records and log entries of a batch are
written as that batch's folders, so a replayed batch rewrites the same
result and a restart resumes after the last committed batch.

Change delivery: each consumer reads the landing folder as a file stream
with its own checkpoint (its position) and its own file sink, whose commit
log delivers every appended file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.session import utc_now
from paystream.sources import landing as L
from paystream.sources import staged as S
from paystream.streaming.batches import BATCH, read_batches, run_available, write_batch

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("staged_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_index", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("refused_at", T.TimestampNTZType()),
    ]
)

# The load log with the batch that wrote each entry.
LOG_SCHEMA = T.StructType(L.LOAD_LOG_SCHEMA.fields + [T.StructField(BATCH, T.LongType())])


class IncrementalLoad:
    """Folders of one incremental load: landing rows, refused records, the
    load log, the parse work table and the stream checkpoint."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.landing = f"{root}/landing"
        self.rejects = f"{root}/rejects"
        self.log = f"{root}/load_log"
        self.work = f"{root}/work"
        self.checkpoint = f"{root}/checkpoint"

    def run(self, spark: SparkSession, listings: DataFrame) -> None:
        """Load every staged file listed since the last run."""

        def batch(df: DataFrame, batch_id: int) -> None:
            stamp = utc_now()
            logged = read_batches(spark, self.log, LOG_SCHEMA)
            earlier = logged.where(F.col(BATCH) < F.lit(batch_id)).select("file_name")
            files = S.unique_files(df).join(earlier, "file_name", "left_anti")
            write_batch(S.with_reasons(S.parse_files(files)), self.work, batch_id)
            work = spark.read.parquet(f"{self.work}/{BATCH}={batch_id}")
            accepted = work.where(F.size("reasons") == 0).select(*S.typed_columns())
            write_batch(L.as_landing(accepted.withColumn("ingested_at", F.lit(stamp).cast("timestamp_ntz"))), self.landing, batch_id)
            refused = work.where(F.size("reasons") > 0).select(
                "file_name", "record_index", "reasons", F.lit(stamp).cast("timestamp_ntz").alias("refused_at")
            )
            write_batch(refused, self.rejects, batch_id)
            write_batch(files.select("file_name", F.lit(stamp).cast("timestamp_ntz").alias("loaded_at")), self.log, batch_id)

        run_available(listings.writeStream.foreachBatch(batch), self.checkpoint)

    def landed(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.landing, L.LANDING_SCHEMA)

    def refused(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.rejects, REJECT_SCHEMA)


def staged_listings(spark: SparkSession, source: str) -> DataFrame:
    """Staged file listings appended to ``source``, as a stream."""
    return spark.readStream.schema(STAGED_SCHEMA).parquet(source)


class ChangeFeed:
    """Rows appended to a landing folder, delivered once to each consumer."""

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")

    def _consumer(self, name: str) -> tuple[str, str]:
        return f"{self.root}/{name}/delivered", f"{self.root}/{name}/position"

    def read(self, consumer: str) -> None:
        """Deliver to ``consumer`` every row appended since its last read."""
        sink, position = self._consumer(consumer)
        rows = self.spark.readStream.schema(L.LANDING_SCHEMA).parquet(self.landing)
        run_available(rows.writeStream.format("parquet").option("path", sink).outputMode("append"), position)

    def delivered(self, consumer: str) -> DataFrame:
        sink, _ = self._consumer(consumer)
        return L.read_or_empty(self.spark, sink, L.LANDING_SCHEMA)
