"""Nearest vectors by cosine, found in robust-pruned directed graphs.

The vectors are dealt into shards, and each shard gets a graph. A greedy beam
search from a few spread entry points proposes neighbours for a vector; pruning keeps
the nearest and drops what lies much nearer to a kept one, so edges point in
different directions and a search needs few steps. Every query searches every
shard, in blocks of queries, and the best of all shards are ranked by their
exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored

#: Vectors of one graph, queries that one task searches together.
SHARD_ROWS, QUERY_ROWS = 6_000, 2_000
#: Edges of a vector, candidates that a search keeps while building and while answering.
EDGES, BUILD_BEAM, SEARCH_BEAM = 24, 48, 96
#: Vectors at which every search begins, so that a dense cluster can't trap it.
ENTRIES = 16
#: A candidate is dropped when it is this many times nearer to a kept neighbour.
RELAXED = 1.2
#: Vectors inserted together.
INSERTED = 512


def _search(unit: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The nearest vectors found for each query, nearest first; -1 fills up."""
    m, every = len(queries), np.arange(len(queries))[:, None]
    found = np.full((m, beam), -1)
    near = np.full((m, beam), -np.inf, np.float32)
    done = np.ones((m, beam), bool)
    n = len(entries)
    found[:, :n], near[:, :n], done[:, :n] = entries, queries @ unit[entries].T, False
    while not done.all():
        at = np.where(done, -np.inf, near).argmax(axis=1)
        left = ~done[every[:, 0], at]
        done[every[:, 0], at] = True
        more = np.where(left[:, None], edges[found[every[:, 0], at]], -1)
        close = np.einsum("med,md->me", unit[more], queries)
        close[(more < 0) | (more[:, :, None] == found[:, None, :]).any(axis=2)] = -np.inf
        found, near = np.concatenate([found, more], 1), np.concatenate([near, close], 1)
        done = np.concatenate([done, np.isneginf(close)], 1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        found, near, done = found[every, best], near[every, best], done[every, best]
    return np.where(np.isneginf(near), -1, found)


def _pruned(unit: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to EDGES neighbours of each node, chosen from its candidates; -1 fills up."""
    every = np.arange(len(nodes))
    order = np.sort(candidates, axis=1)
    order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
    order[order == nodes[:, None]] = -1
    apart = 2 - 2 * np.einsum("mcd,md->mc", unit[order], unit[nodes])
    apart[order < 0] = np.inf
    between = 2 - 2 * np.matmul(unit[order], unit[order].transpose(0, 2, 1))
    out = np.full((len(nodes), EDGES), -1)
    for k in range(EDGES):
        at = apart.argmin(axis=1)
        left = np.isfinite(apart[every, at])
        if not left.any():
            break
        out[left, k] = order[every, at][left]
        drop = RELAXED**2 * between[every, at] <= apart
        drop[every, at] = True
        apart[drop] = np.inf
    return out


def _entries(unit: np.ndarray) -> np.ndarray:
    """Vectors far from one another: each next one is the farthest from those before."""
    chosen, near = [0], unit @ unit[0]
    while len(chosen) < min(ENTRIES, len(unit)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, unit @ unit[chosen[-1]])
    return np.unique(chosen)


def _graph(unit: np.ndarray) -> np.ndarray:
    """Edges of every vector."""
    n = len(unit)
    edges = np.full((n, EDGES), -1)
    entries = _entries(unit)
    order = np.random.default_rng(n).permutation(n)
    order = np.concatenate([entries, order[~np.isin(order, entries)]])
    edges[entries] = _pruned(unit, entries, np.tile(entries, (len(entries), 1)))
    for turn in range(2):
        at = 0 if turn else len(entries)
        while at < n:
            nodes = order[at : at + min(INSERTED, max(at, 16) if not turn else n)]
            at += len(nodes)
            near = _search(unit, edges, entries, unit[nodes], BUILD_BEAM)
            own = edges[nodes] if turn else np.tile(nodes[: min(len(nodes), 16)], (len(nodes), 1))
            edges[nodes] = _pruned(unit, nodes, np.concatenate([near, own], 1))
            # the neighbours point back, and prune what is too much
            source, target = np.repeat(nodes, EDGES), edges[nodes].ravel()
            source, target = source[target >= 0], target[target >= 0]
            close = (unit[source] * unit[target]).sum(axis=1)
            by = np.lexsort((-close, target))
            source, target = source[by], target[by]
            hit, first, number = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, number)
            back = np.full((len(hit), 2 * EDGES), -1)
            few = place < 2 * EDGES
            back[np.repeat(np.arange(len(hit)), number)[few], place[few]] = source[few]
            for i in range(0, len(hit), INSERTED):
                part = hit[i : i + INSERTED]
                edges[part] = _pruned(unit, part, np.concatenate([edges[part], back[i : i + INSERTED]], 1))
    return edges


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    exact = np.stack(vectors.to_numpy()).astype(np.float64)
    return exact, (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)


def _indexed(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", kind="stable", ignore_index=True)
    # equal vectors are one point here, as pruning would leave all but one without edges
    return rows.assign(place=np.arange(len(rows)), edges=list(_graph(_unit(rows["embedding"])[1]).astype(np.int32)))


def _answered(k: int):
    def answer(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = index.sort_values("place", ignore_index=True)
        (exact, unit), (asked, asked_unit) = _unit(index["embedding"]), _unit(queries["embedding"])
        found = _search(unit, np.stack(index["edges"].to_numpy()), _entries(unit), asked_unit, max(SEARCH_BEAM, 2 * k))[:, : 4 * k + 4]
        # sums in one order, so that equal vectors score equally everywhere
        score = np.einsum("mcd,md->mc", exact[found], asked) / (np.linalg.norm(exact, axis=1)[found] * np.linalg.norm(asked, axis=1)[:, None])
        own = np.broadcast_to(queries["vec_id"].to_numpy()[:, None], found.shape)
        out = pd.DataFrame({"query_id": own[found >= 0], "vec_id": index["ids"].to_numpy()[found[found >= 0]], "score": score[found >= 0]}).explode("vec_id")
        out["vec_id"] = out["vec_id"].astype("int64")
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)
    return answer


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest vectors of each query.

    Ties go to the smaller vec_id, and a query never finds itself. Null and zero
    vectors, and those with null or non-finite components, take no part; vectors
    of another length than the query's are not compared. Of equal vectors only
    the k + 1 with the smallest ids are indexed, as no others can be in a result.
    """
    spark = prepared(vectors.sparkSession)
    usable = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asked")).where(usable)
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    points = stored(rows.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("ids")).withColumn("length", F.size("embedding")), "points")
    queries = stored(rows.where("asked").select("vec_id", "embedding", F.size("embedding").alias("length")), "queries")
    shards, blocks = 1 + points.count() // SHARD_ROWS, 1 + queries.count() // QUERY_ROWS
    index = stored(points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("length", "shard").applyInPandas(
        _indexed, "embedding array<double>, vec_id long, ids array<long>, length int, shard int, place int, edges array<int>"), "index")
    each_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    each_shard = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    keys = ["length", "shard", "block"]
    found = each_block.groupBy(keys).cogroup(each_shard.groupBy(keys)).applyInPandas(_answered(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
