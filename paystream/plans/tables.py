"""Reading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.session import configure, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table; column pruning and filters reach the scan."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))
