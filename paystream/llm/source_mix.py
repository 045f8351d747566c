"""Mixing document sources to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, repeated as often as allowed.
A document's virtual finish time is the number of words its source has sent
when it is through, divided by the source's target. All queues are merged in
the order of finish times, and the mix ends where the total budget is spent.
There every source has sent its target, give or take a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.tables import numbered, stored, texts

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all documents, and how often a document may repeat.
BUDGET, REPEATS = 1.5, 2
#: Documents that one task brings into order.
ORDERED_ROWS = 100_000
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, target``: the words that each source should give.

    Sources share the budget by weight. None gives more than ``repeats`` times
    its size; what it can't give is shared by the others in the same way. With
    the sources ordered by what they hold for each unit of weight, the level of
    the others after the first k are full is known for every k, and the highest
    of these levels is the one that spends the budget.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * repeats))
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, whole = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(whole) * budget - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def source_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """How much of every document the mix takes.

    ``doc_id, size, source_size, target, taken, copies``: sizes are in words,
    taken counts repeats. Documents without words are never taken. A null source
    is a source of its own, the last. Repeated rows are queued each; rows without
    a doc_id are left out. The same documents always give the same mix.
    """
    rows = stored(texts(docs, F.col("source").cast("string").alias("source")).select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    parts = 1 + rows.count() // ORDERED_ROWS
    targets = stored(source_targets(rows, weights, budget, repeats), "targets")
    goal = targets.select(F.col("source").alias("of"), "source_size", "target")
    sized = rows.join(goal, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    queued = (sized.where("size > 0 AND target > 0").select("row", "doc_id", "source", "size", "target", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy"))
              .withColumn("place", F.col("copy") + F.pmod(F.xxhash64("doc_id", "copy"), F.lit(1 << 30)) / (1 << 30)))
    sent = numbered(queued, ["source"], [F.col("place"), F.col("doc_id"), F.col("row")], F.floor(F.col("place") * parts), F.col("size"), "before")
    timed = sent.withColumn("finish", (F.col("before") + F.col("size")) / F.col("target"))
    # equal spans of virtual time hold equal numbers of words, so they are even parts of the merged order
    merged = numbered(timed.select("row", "doc_id", "copy", "size", "finish"), [], [F.col("finish"), F.col("doc_id"), F.col("copy"), F.col("row")],
                      F.floor(F.col("finish") * parts), F.col("size"), "spent")
    limit = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("limit")).first()["limit"]
    taken = (merged.where(F.col("spent") + F.col("size") <= limit + 0.5)
             .groupBy(F.col("row").alias("taken_row")).agg(F.count("*").alias("copies")))
    copies = F.coalesce("copies", F.lit(0).cast("long"))
    return (sized.join(taken, F.col("row") == F.col("taken_row"), "left")
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")))


def mixed(docs: DataFrame) -> DataFrame:
    """The rows that the mix takes, with their columns; a row taken twice comes twice."""
    copies = source_mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").cast("int").alias("_copies"))
    taken = docs.join(copies.hint("merge"), docs["doc_id"] == copies["_taken"])
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
