"""Whitening of embeddings by the covariance of their distinct vectors.

Vectors are scaled to whole numbers and equal ones are grouped, so a vector that
fills a third of the table is fitted and whitened once. Each group weighs one, or
as much as it has members. Sums and centred matrix products are added up within
tasks first; only one number for each pair of dimensions reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored

#: Whole steps of one unit, and components that are returned.
SCALE, COMPONENTS = 256, 4
#: A vector that one row in so many holds is sent to all tasks; there are no more such vectors than this.
COMMON = 1000
#: Largest entry, in steps, that the exact sums allow for.
LARGEST = 1 << 40


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _summed(fit: DataFrame, column: str, per_batch: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The sum of ``per_batch(vectors, weights)``, an array of ``size`` numbers, over all batches."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            if len(batch):
                total += per_batch(_matrix(batch.column(column), kind), batch.column("weight").to_numpy()).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "total"])

    name = "long" if kind is np.int64 else "double"
    out = np.zeros(size, kind)
    for r in fit.select(column, "weight").mapInArrow(added, f"at long, total {name}").groupBy("at").agg(F.sum("total").alias("total")).collect():
        out[r["at"]] = r["total"]
    return out


def _covariance(fit: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return (x - mean).T @ ((x - mean) * weight[:, None])

    return _summed(fit, column, product, len(mean) ** 2, np.float64).reshape(len(mean), -1) / n


def _joined(rows: DataFrame, fit: DataFrame, n_rows: int) -> DataFrame:
    """Give every row what was computed for its vector, common vectors without a shuffle."""
    often = F.col("copies") * COMMON >= n_rows
    common = stored(fit.where(often), "common-vectors")
    found = rows.join(F.broadcast(common.withColumnRenamed("x", "of")), F.col("x") == F.col("of"), "left")
    others = found.where("of IS NULL").select("vec_id", "x")
    rest = fit.where(~often).withColumn("key", F.xxhash64("x")).join(others.withColumn("key", F.xxhash64("x")), ["key", "x"])
    columns = ["vec_id", *[c for c in fit.columns if c not in ("x", "copies")]]
    return found.where("of IS NOT NULL").select(*columns).union(rest.select(*columns))


def whitened(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """Place every vector on the strongest components, each scaled to variance one.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``: one
    row for each vector and component, numbered from 1 by falling variance. n is
    the fitted weight, deviation the exact squared distance of n times the vector
    from the sum of all (a decimal), explained the component's share of the
    variance. identity_error is how far the covariance of the results is from the
    identity matrix. ``by_copies`` weighs a vector by how often it occurs.

    Vectors that are null, empty or hold a null, non-finite or huge entry are left
    out, as are those of another length than most. Repeated rows and rows without
    a vec_id stay. With fewer dimensions there are fewer components; one without
    variance places every vector at 0 and shows as an identity_error of 1.
    """
    prepared(vectors.sparkSession)
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < LARGEST, F.lit(False)))
    rows = stored(vectors.where(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), steps.alias("x")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    dims, n_rows = lengths or (1, 0)
    rows = rows.where(F.size("x") == dims)
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    fit = stored(rows.groupBy("x").agg(F.count("*").alias("copies"), weight.alias("weight")), "distinct-vectors")
    n = int(fit.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    sums = _summed(fit, "x", lambda x, weight: weight @ x, dims, np.int64)
    covariance = _covariance(fit, "x", sums / max(n, 1), max(n, 1))
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    total = np.trace(covariance)
    varied = values > total * 1e-13
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"), np.int64)
            out = (x - sums / n) @ axes * scale
            # squares of large numbers in three parts, none of which leaves 64 bits
            high, low = np.divmod(n * x - sums, 1 << 28)
            parts = [pa.array((a * b).sum(axis=1)) for a, b in ((high, high), (high, low), (low, low))]
            place = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32()), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, place, *parts], [*batch.schema.names, "place", "high", "both", "low"])

    results = stored(fit.mapInArrow(placed, "x array<long>, copies long, weight long, place array<double>, high long, both long, low long"), "whitened-vectors")
    k = len(values)
    middle = _summed(results, "place", lambda p, weight: weight @ p, k, np.float64) / max(n, 1)
    error = float(np.abs(_covariance(results, "place", middle, max(n, 1)) - np.eye(k)).max())
    deviation = F.expr(f"CAST(high AS DECIMAL(20, 0)) * {1 << 56} + CAST(both AS DECIMAL(20, 0)) * {1 << 29} + low").cast("decimal(38,0)")
    explained = F.array(*[F.lit(float(v / total) if total else 0.0) for v in values])
    return (_joined(rows, results.select("x", "copies", "place", deviation.alias("deviation")), n_rows)
            .select("vec_id", "deviation", F.posexplode("place").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
