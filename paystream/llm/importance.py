"""Importance resampling of documents towards a target distribution.

Words, and pairs of words if wanted, are hashed by CRC-32 into buckets. A bucket
that the target texts fill more than the documents do has a positive gain, and a
document's weight is the sum of its features' gains. A random term, fixed by the
document's id, turns the highest scores into a weighted sample without replacement.

A CRC is slow to compute for every word again. The words and pairs that are
frequent anywhere in the documents, a bounded number, are sent to every task
with their CRC; the others are computed where they stand, those of pairs from the
state after the first word. Both give the same buckets, so the choice of
frequent words changes the speed only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import numbered, prepared, stored
from paystream.llm.words import words

BUCKETS, MIN_WORDS, SHARE, SEED = 10_000, 20, 0.1, 2024
#: Most frequent words, and as many pairs, that every task receives.
HEAD = 1 << 16
#: A word is a candidate where it makes up this share of some batch.
FREQUENT = 1 / 20_000


@dataclass
class Head:
    """Frequent words and pairs, with the CRC of each."""

    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_states: np.ndarray


def _pairs(found: pa.Array, at: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Places of the words that another word of their text follows, and the joined pairs."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = np.flatnonzero(text[:-1] == text[1:])
    return first, pc.binary_join_element_wise(found.take(pa.array(first)), found.take(pa.array(first + 1)), pa.scalar(b" ", pa.large_binary()))


def frequent_features(docs: DataFrame, longest: int) -> Head:
    """The most frequent words and pairs of all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = words(batch.column("text"))
            for size, features in enumerate([found, _pairs(found, at)[1]][:longest], 1):
                counts = pc.value_counts(features)
                often = counts.filter(pc.greater(counts.field("counts"), max(1, len(found) * FREQUENT)))
                yield pa.RecordBatch.from_arrays([pa.array([size] * len(often), pa.int32()), often.field("values").cast(pa.binary()), often.field("counts")], ["size", "feature", "n"])

    counts = stored(docs.select("text").mapInArrow(counted, "size int, feature binary, n long").groupBy("size", "feature").agg(F.sum("n").alias("n")), "frequent")
    best = [[bytes(r.feature) for r in counts.where(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(HEAD).collect()] for size in (1, 2)]
    arrays = [x for features in best for x in (pa.array(features, pa.large_binary()), np.array([zlib.crc32(f) for f in features] + [0], np.int64))]
    return Head(*arrays)


def _looked_up(features: pa.Array, head: pa.Array, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of each frequent feature, and the places of all others."""
    place = pc.index_in(features, value_set=head).fill_null(-1).to_numpy(zero_copy_only=False)
    return states[place], np.flatnonzero(place < 0)


def text_buckets(texts: pa.Array, head: Head, longest: int = 1, buckets: int = BUCKETS) -> tuple[np.ndarray, pa.Array]:
    """Each text's number of words, and the buckets of its words and pairs."""
    found, at = words(texts)
    states, tail = _looked_up(found, head.words, head.states)
    states[tail] = [zlib.crc32(w) for w in found.take(pa.array(tail)).to_pylist()]
    ends = at
    if longest > 1:
        first, joined = _pairs(found, at)
        pairs, tail = _looked_up(joined, head.pairs, head.pair_states)
        after = found.take(pa.array(first[tail] + 1)).to_pylist()
        pairs[tail] = [zlib.crc32(b" " + w, state) for w, state in zip(after, states[first[tail]].tolist())]
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        text = np.concatenate([text, text[first]])
        order = np.argsort(text, kind="stable")
        states, ends = np.concatenate([states, pairs])[order], np.searchsorted(text[order], np.arange(len(at)))
    return np.diff(at), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(states % buckets, pa.int32()))


def _features(rows: DataFrame, head: Head, longest: int, buckets: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = text_buckets(batch.column("text"), head, longest, buckets)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), found], ["row", "doc_id", "n_words", "buckets"])

    return rows.mapInArrow(read, "row long, doc_id long, n_words long, buckets array<int>")


def _bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in features.select("buckets").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target fills each bucket, rounded down."""
    n, s, t = len(own), int(own.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(own.tolist(), target.tolist())], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
                      share: float = SHARE, seed: int = SEED) -> DataFrame:
    """How much each document resembles the target texts, and which ones are drawn.

    ``doc_id, n_features, weight, score, rank``: features are single words, and
    with ``longest=2`` pairs of successive words too. ``share`` of the documents
    with at least ``min_words`` words are drawn, the highest scores first, and
    numbered from 1; rank is null for the others. Equal scores go to the smaller
    doc_id. Null and empty texts have no features and weight 0. There is one row
    for each row of ``docs``: repeated rows are drawn each, and rows without a
    doc_id are scored without a random term and never drawn. Without target
    texts, documents of frequent words weigh less.
    """
    prepared(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text)
    wanted = target.select(F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("doc_id"), text)
    head = frequent_features(rows, longest)
    features = stored(_features(rows, head, longest, buckets), "features")
    gains = bucket_gains(_bucket_totals(features, buckets), _bucket_totals(_features(wanted, head, longest, buckets), buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("buckets")
            sums = np.concatenate([[0], np.cumsum(gains[found.flatten().to_numpy()])]).astype(np.int64)
            sizes = found.value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])], ["row", "doc_id", "n_words", "n_features", "weight"])

    weights = features.mapInArrow(weighed, "row long, doc_id long, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    chance = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    able = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    scored = stored(weights.withColumns({"score": F.col("weight") + F.coalesce(chance, F.lit(0)), "able": able}), "scores")
    # ranges of the order are numbered each, so no task holds all documents
    order = [F.desc("able"), F.desc("score"), F.col("doc_id"), F.col("row")]
    ranges = stored(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    rank = numbered(ranges, [], order, F.col("range"), F.lit(1), "before")
    most = math.floor(round(share * 100, 9) * scored.where("able").count() / 100)
    place = F.col("before") + 1
    return rank.select("doc_id", "n_features", "weight", "score", F.when(F.col("able") & (place <= most), place).cast("long").alias("rank"))
