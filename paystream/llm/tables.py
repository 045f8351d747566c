"""What the operators share: document columns, written intermediate tables,
batch limits for Python stages and numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.session import run_dir

#: Rows and bytes of one Arrow batch, so that long texts don't fill a worker.
BATCH_ROWS, BATCH_BYTES = 1000, 32 << 20


def prepared(spark: SparkSession) -> SparkSession:
    """Bound the batches that Python stages receive and keep joins adaptive."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` (long), ``text`` (null becomes empty) and the named columns.

    Rows without a doc_id can't be named in a result and are left out. Other
    columns of the input are ignored, whatever their names.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the frame below the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: list[str], order: list[Column], bucket: Column, value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows before this one.

    ``bucket`` splits every group into ordered parts: a row of a lower bucket
    comes before all rows of a higher one. Each part is summed on its own and
    starts at the total of the parts before it, so no group, however large,
    passes through one task.
    """
    rows = rows.withColumns({"_bucket": bucket, "_value": value})
    keys = [F.col(g) for g in group]
    sums = rows.groupBy(*group, "_bucket").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_bucket").alias("_part"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_bucket") == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, same)
            .withColumn(out, F.col("_inside") + F.col("_start"))
            .drop("_bucket", "_value", "_inside", "_part", "_start", *[f"_{g}" for g in group]))
