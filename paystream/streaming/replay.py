"""Replay a recorded table into an append-only folder in arrival order.

A streaming job reads its input from a folder that grows by appended
files. To run the same job over a recorded history (a topic archive, the
landing table), the history is cut into consecutive arrival slices and
appended one slice at a time, with the streaming job run after each. The
slices are cut at approximate quantiles of the arrival order, so each slice
is one Spark job over a range of the history and no slice is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class ArrivalReplay:
    """Cut ``rows`` into ``slices`` arrival slices by ``order`` (a numeric
    column; NULL arrives last) and append them to ``source`` on request."""

    def __init__(self, spark: SparkSession, rows: DataFrame, order: Column, root: str, slices: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = f"{self.root}/source"
        self.schema = rows.schema
        key = order.cast("double")
        cuts = []
        if slices > 1:
            cuts = rows.select(key.alias("_k")).where(F.col("_k").isNotNull()).approxQuantile(
                "_k", [i / slices for i in range(1, slices)], 1e-4
            )
        slice_of = F.lit(len(cuts))
        for i, cut in reversed(list(enumerate(cuts))):
            slice_of = F.when(key <= F.lit(cut), F.lit(i)).otherwise(slice_of)
        slice_of = F.when(key.isNull(), F.lit(len(cuts))).otherwise(slice_of)
        self.rows, self.slice_of = rows, slice_of
        self.slices = len(cuts) + 1

    def append(self, i: int) -> None:
        """Append slice ``i`` to the source folder, straight from the history."""
        self.rows.where(self.slice_of == F.lit(i)).write.mode("append").parquet(self.source)

    def stream(self) -> DataFrame:
        """The source folder as a stream; each run picks up new files."""
        return self.spark.readStream.schema(self.schema).parquet(self.source)
