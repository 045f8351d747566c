"""The typed landing table of payments: creation, bulk loads from staged
files, change delivery, clustered layout and first-delivery reduction.

Plain Parquet has no transactions, so every write here is either a full
replacement into a fresh folder or an append guarded by a log of what has
already been written (loaded file names, stored keys), which makes reruns
add nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.session import utc_now
from paystream.sources import staged as S

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("decline_reason", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def as_landing(df: DataFrame) -> DataFrame:
    """Select the 15 landing columns with their landing types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields])


#: Rows of one file of a clustered table, about 100 MB.
FILE_ROWS = 1_000_000


def clustered_by_event_ts(df: DataFrame) -> DataFrame:
    """Range-partition rows on event_ts and sort each partition, so every
    output file covers one contiguous time range and its row-group
    statistics let range reads skip the rest. The number of partitions
    follows the number of rows, which Parquet footers hold."""
    n = 1 + df.count() // FILE_ROWS
    return df.repartitionByRange(n, "event_ts").sortWithinPartitions("event_ts")


def create_landing_table(spark: SparkSession, rows: DataFrame, database: str, table: str, location: str) -> DataFrame:
    """Create the namespace if missing, then create or replace the typed
    landing table, clustered by event_ts. Rows are not filtered: the table
    keeps repeated rows and NULLs as they arrive."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/{database}.db'")
    (
        clustered_by_event_ts(as_landing(rows))
        .write.mode("overwrite")
        .option("path", f"{location}/{database}.db/{table}")
        .saveAsTable(f"{database}.{table}")
    )
    return spark.table(f"{database}.{table}")


def write_clustered_copy(rows: DataFrame, path: str) -> None:
    """Write the table partitioned by UTC event date, ordered by event_ts."""
    (
        clustered_by_event_ts(as_landing(rows))
        .withColumn("event_date", F.to_date("event_ts"))
        .sortWithinPartitions("event_date", "event_ts")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_event_range(spark: SparkSession, path: str, from_ts: datetime, to_ts: datetime) -> DataFrame:
    """Rows with from_ts <= event_ts < to_ts from a clustered copy.

    The date predicate prunes partitions; the event_ts predicate is pushed
    into the Parquet scan, where sorted files skip non-matching row groups.
    """
    lo = F.lit(from_ts).cast("timestamp_ntz")
    hi = F.lit(to_ts).cast("timestamp_ntz")
    df = spark.read.parquet(path)
    return df.where(
        (F.col("event_date") >= F.to_date(lo))
        & (F.col("event_date") <= F.to_date(hi))
        & (F.col("event_ts") >= lo)
        & (F.col("event_ts") < hi)
    ).select(*LANDING_COLUMNS)


def first_delivery(payments: DataFrame) -> DataFrame:
    """One row per event_id: the earliest ingested_at (NULL last), then the
    smallest by the other columns in table order, NULLs first.

    ``min_by`` over a sort key is a partial aggregate, so repeated ids are
    reduced before the shuffle.
    """
    rest = [c for c in LANDING_COLUMNS if c not in ("event_id", "ingested_at")]
    key = F.struct(F.col("ingested_at").isNull(), F.col("ingested_at"), *[F.col(c) for c in rest])
    value = F.struct(*[c for c in LANDING_COLUMNS if c != "event_id"])
    return (
        payments.groupBy("event_id")
        .agg(F.min_by(value, key).alias("r"))
        .select("event_id", *[F.col(f"r.{c}").alias(c) for c in LANDING_COLUMNS if c != "event_id"])
    )


def copy_into(
    spark: SparkSession,
    staged: DataFrame,
    landing_path: str,
    reject_path: str,
    log_path: str,
    work_path: str,
    loaded_at: datetime | None = None,
) -> int:
    """Bulk-load staged files into the landing table; returns rows loaded.

    Files already in the load log are skipped, so a rerun adds nothing. The
    new files are parsed once into a work table (cutting the lineage), from
    which accepted rows are appended to the landing table with one load
    time for the whole run, and refused records to the reject table with
    their reasons. Each load writes a folder of its own, numbered after the
    last one in the log, and the log entry comes last: a run that follows a
    load that broke off replaces what that load had written.
    """
    stamp = loaded_at or utc_now()
    log = read_or_empty(spark, log_path, T.StructType(LOAD_LOG_SCHEMA.fields + [T.StructField("load", T.IntegerType())]))
    load = log.agg(F.coalesce(F.max("load") + 1, F.lit(0)).alias("n")).first()["n"]
    files = S.unique_files(staged).join(log.select("file_name"), "file_name", "left_anti")
    parsed = S.with_reasons(S.parse_files(files))
    parsed.write.mode("overwrite").parquet(work_path)
    work = spark.read.parquet(work_path)
    accepted = work.where(F.size("reasons") == 0).select(*S.typed_columns()).withColumn(
        "ingested_at", F.lit(stamp).cast("timestamp_ntz")
    )
    accepted = as_landing(accepted)
    accepted.write.mode("overwrite").parquet(f"{landing_path}/load={load}")
    (
        work.where(F.size("reasons") > 0)
        .select("file_name", "record_index", "reasons", F.lit(stamp).cast("timestamp_ntz").alias("refused_at"))
        .write.mode("overwrite")
        .parquet(f"{reject_path}/load={load}")
    )
    work.select("file_name").distinct().select("file_name", F.lit(stamp).cast("timestamp_ntz").alias("loaded_at")).write.mode(
        "overwrite"
    ).parquet(f"{log_path}/load={load}")
    return spark.read.parquet(work_path).where(F.size("reasons") == 0).count()


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing table's rows. While a load is running or after one broke
    off, its folder may hold rows that the next run replaces."""
    return read_or_empty(spark, landing_path, LANDING_SCHEMA).select(*LANDING_COLUMNS)
