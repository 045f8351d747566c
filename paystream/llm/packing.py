"""Best-fit packing of documents into training sequences.

Documents and gaps are matched in bulk. A round sorts both by size, largest
first, over all tasks. Read in that order, the last open gap before a document is
the smallest that holds it, so the document takes it. Each task sweeps its own
range; what stays open there is matched across ranges by rank: a gap that is the
n-th open one goes to the next document that finds n open gaps. Thus no gap is
claimed twice, and the result is that of placing documents one by one, longest
first. Then the gaps shrink, and the next round matches the documents left over.

A gap with room for several of the longest documents offers itself as often in one
round. New sequences open only when no document left fits a gap. The rounds grow
with the number of documents in a sequence, not with the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored, texts
from paystream.llm.tokens import text_tokens, tokenizer_path

SEQUENCE_TOKENS, END_ID = 2048, 0
#: Documents longer than this share of a sequence are placed before all others.
LONG = 1 / 3

_SWEPT = "part int, document long, length long, sequence long, rank long"


def _pieces(path: str, longest: int, end: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = text_tokens(path).encode, end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + close
                rows += [(doc, k, at // 4, min(len(ids) - at, 4 * longest) // 4, zlib.crc32(ids[at : at + 4 * longest]))
                         for k, at in enumerate(range(0, len(ids), 4 * longest))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each document the last open gap of this range; number what stays open.

    ``rank`` counts from the gaps that are open where the range begins: a document
    without a gap takes the one of its rank there, a gap left over becomes the one
    of its rank.
    """
    part, gaps, missing = TaskContext.get().partitionId(), [], 0
    names, types = [f.split()[0] for f in _SWEPT.split(", ")], (pa.int32(), *[pa.int64()] * 4)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)

    for batch in batches:
        rows = []
        for size, document, sequence in zip(*(batch.column(c).to_pylist() for c in ("size", "document", "sequence"))):
            if document is None:
                gaps.append(sequence)
            elif gaps:
                rows.append((part, document, size, gaps.pop(), None))
            else:
                rows.append((part, document, size, None, -missing))
                missing += 1
        yield table(rows)
    for at in range(0, len(gaps), 10_000):
        yield table([(part, None, None, sequence, k - missing + 1) for k, sequence in enumerate(gaps[at : at + 10_000], at)])


def matched(documents: DataFrame, gaps: DataFrame) -> DataFrame:
    """``document, length, sequence``: the gap that each document takes, or null.

    ``documents`` has ``document, length`` and ``gaps`` has ``sequence, size``. From
    the longest document to the shortest, each takes the smallest gap that is still
    free and holds it.
    """
    both = (documents.select(F.col("length").alias("size"), "document", F.lit(None).cast("long").alias("sequence"))
            .union(gaps.select("size", F.lit(None).cast("long"), "sequence")))
    # gaps come before documents of their size; the hash spreads equal sizes over several ranges
    order = [F.desc("size"), F.col("document").asc_nulls_first(), F.xxhash64("sequence"), F.col("sequence")]
    swept = stored(both.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_swept, _SWEPT), "swept")
    open_ = swept.where("rank IS NOT NULL")
    # one row for each range
    change = open_.groupBy("part").agg(F.sum(F.when(F.col("document").isNull(), 1).otherwise(-1)).alias("change"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = change.select("part", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("start"))
    # a range leaves at most one document and then one gap of each rank
    ranks = Window.partitionBy("number").orderBy("part", F.col("document").isNull())
    found = (open_.join(starts, "part").withColumn("number", F.col("start") + F.col("rank"))
             .withColumn("gap", F.lag("sequence").over(ranks)).where("document IS NOT NULL").select("document", "length", F.col("gap").alias("sequence")))
    return swept.where("rank IS NULL").select("document", "length", "sequence").union(found)


def best_fit(documents: DataFrame, capacity: int) -> DataFrame:
    """``document, sequence``: a sequence for every row of ``document, length``."""
    spark, opened = documents.sparkSession, 0
    gaps = documents.select(F.col("document").alias("sequence"), F.col("length").alias("free")).where("false")
    places = [gaps.select(F.col("sequence").alias("document"), "sequence")]
    long = F.col("length") > int(capacity * LONG)
    for left in (documents.where(long), documents.where(~long)):
        while (lengths := left.agg(F.max("length").alias("most"), F.min("length").alias("least"), F.sum("length").alias("sum")).first())["sum"]:
            if (gaps.agg(F.max("free").alias("free")).first()["free"] or 0) < lengths["least"]:
                more = -(-lengths["sum"] // capacity)
                gaps = gaps.union(spark.range(opened, opened + more).select("id", F.lit(capacity).cast("long")))
                opened += more
            times = F.greatest(F.lit(1).cast("long"), F.floor(F.col("free") / lengths["most"]))
            offers = gaps.where(F.col("free") >= lengths["least"]).select("sequence", F.floor(F.col("free") / times).alias("size"), F.explode(F.sequence(F.lit(1).cast("long"), times)))
            found = stored(matched(left, offers), "matched")
            placed, left = found.where("sequence IS NOT NULL"), found.where("sequence IS NULL").select("document", "length")
            places.append(placed.select("document", "sequence"))
            used = placed.groupBy("sequence").agg(F.sum("length").alias("used"))
            gaps = stored(gaps.join(used, "sequence", "left").select("sequence", (F.col("free") - F.coalesce("used", F.lit(0))).alias("free")).where("free > 0"), "gaps")
    return reduce(DataFrame.union, places)


def packed(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document
    is its token ids and the end id; only one longer than a sequence is cut. An
    empty or null text is its end id alone. Repeated rows are packed each; rows
    without a doc_id are left out; an empty table needs no sequence.
    """
    prepared(docs.sparkSession)
    cut = texts(docs).mapInArrow(_pieces(tokenizer or tokenizer_path(), capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
    pieces = stored(cut.withColumn("document", F.monotonically_increasing_id()), "pieces")
    places = best_fit(pieces.select("document", "length"), capacity).withColumnRenamed("sequence", "sequence_id")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "document").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(places, "document").withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")))
            .select(*cut.columns, "sequence_id", "offset"))
