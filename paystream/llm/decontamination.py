"""Benchmark passages in documents, found by winnowing.

A benchmark item is known by its windows of ten successive words. The smallest
hash among the five-word runs of a window is the window's fingerprint, so
neighbouring windows mostly share one, and any ten words that a document shares
with an item have the same fingerprint in both. Fingerprints of documents and
items are joined, and each hit is extended to the windows around it by a hash of
all their words. An item of fewer than ten words is one window, which is its own
fingerprint.

Documents only give rows for fingerprints that a bit map of the items' holds.
The map has a fixed size: with very many items it lets more rows through to the
join, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.shingles import mixed
from paystream.llm.tables import prepared, stored
from paystream.llm.words import hashes, slices, words

#: Words of a window, and of the runs whose smallest hash is its fingerprint.
WINDOW, RUN = 10, 5
#: Bits of the map of fingerprints, as a power of two: 4 MB.
MAP_BITS = 25

_FACTORS = np.random.default_rng(13).integers(0, 1 << 63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOUND = "array<struct<start: long, length: long, fingerprint: long, window: long>>"
_KEY = ["length", "fingerprint", "window"]


def _runs(word: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at the starts."""
    total = np.uint64(length)
    for k in range(length):
        total = total + word[k:][starts] * _FACTORS[k]
    return mixed(total)


def _windows(word: np.ndarray, at: np.ndarray, length: int, known: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """``text, start, length, fingerprint, window`` of all windows, or of those whose fingerprint may be known."""
    n = len(word) - length + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    if length == WINDOW:
        runs = _runs(word, slice(len(word) - RUN + 1), RUN)
        prints = runs[:n].copy()
        for k in range(1, WINDOW - RUN + 1):
            np.minimum(prints, runs[k : k + n], out=prints)
        # the smallest of several hashes is rarely large, so its bits are spread anew
        prints = mixed(prints)
    else:
        prints = _runs(word, slice(n), length)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = text[:n] == text[length - 1 :]
    if known is not None:
        bit = prints & np.uint64((1 << MAP_BITS) - 1)
        whole &= (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    starts = np.flatnonzero(whole)
    text = text[starts]
    return text, starts - at[text], np.full(len(starts), length), prints[starts].view(np.int64), _runs(word, starts, length).view(np.int64)


def _found(texts: pa.Array, lengths: list[int] | None, known: np.ndarray | None) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """For slices of the texts, each text's number of words and its windows.

    Without ``lengths``, a text with fewer words than a window is one window.
    """
    for part in slices(texts):
        found, at = words(part)
        word, sizes = hashes(found), np.diff(at)
        own = [_windows(word, at, n, known) for n in (lengths or range(1, WINDOW + 1))]
        text, *columns = (np.concatenate(c) for c in zip(*own)) if own else [np.empty(0, np.int64)] * 5
        if lengths is None:
            right = columns[1] == np.minimum(sizes, WINDOW)[text]
            text, columns = text[right], [c[right] for c in columns]
        order = np.argsort(text, kind="stable")
        ends = np.searchsorted(text[order], np.arange(len(part) + 1)).astype(np.int32)
        yield sizes, pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(c[order], pa.int64()) for c in columns], ["start", *_KEY]))


def _with_windows(rows: DataFrame, key: str, lengths: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """``row, <key>, n_words, found``: the windows of every row's text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sizes, found in _found(batch.column("text"), lengths, known):
                part = batch.slice(at, len(sizes))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column(key), pa.array(sizes, pa.int64()), found], ["row", key, "n_words", "found"])
                at += len(sizes)

    kind = "long" if key == "doc_id" else "string"
    texts = rows.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast(kind).alias(key), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(read, f"row long, {key} {kind}, n_words long, found {_FOUND}")


def _bit_map(windows: DataFrame) -> np.ndarray:
    """One bit for each fingerprint; at most 2 ** MAP_BITS / 64 numbers reach the driver."""
    bit = F.col("fingerprint").bitwiseAND((1 << MAP_BITS) - 1)
    parts = windows.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(fingerprint & 63 AS INT))")).alias("bits")).toPandas()
    out = np.zeros((1 << MAP_BITS) // 64, np.int64)
    out[parts["at"].to_numpy(np.int64)] = parts["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the items of a benchmark.

    ``doc_id, n_words, spans, items``: spans are the document's stretches of
    words (``start``, and ``end`` after the last) that lie in windows of items,
    in order and without overlap; items are the ids, as sorted text, of the items
    that hold these windows. Both are empty for clean documents. Null, empty and
    blank texts have no words and share nothing. There is one row for each row of
    ``docs``, repeated ones and those without a doc_id included. Items without an
    id are left out, and rows that repeat an item_id are one item.
    """
    prepared(docs.sparkSession)
    items = stored(_with_windows(benchmark.where("item_id IS NOT NULL"), "item_id").select("item_id", F.inline("found")).select("item_id", *_KEY).distinct(), "benchmark-windows")
    known = stored(items.select(*_KEY).distinct(), "known-windows")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())
    read = stored(_with_windows(docs, "doc_id", lengths or [WINDOW], _bit_map(known)), "document-windows")
    hits = stored(read.where(F.size("found") > 0).select("row", F.inline("found")).join(known, _KEY), "hits")

    ordered = Window.partitionBy("row").orderBy("start", "length")
    end = F.col("start") + F.col("length")
    apart = F.col("start") > F.coalesce(F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = (hits.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max(end).alias("end"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    held = (hits.select("row", *_KEY).distinct().join(items, _KEY).select("row", "item_id").distinct()
            .groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    none = F.array().cast("array<struct<start: long, end: long>>")
    return (read.select("row", "doc_id", "n_words").join(spans, "row", "left").join(held, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
