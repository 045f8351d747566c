"""Toxicity scores from a counterfactual-regularised linear classifier.

A text is described by which words and word beginnings it holds, so a new
ending of a known insult still counts. Scripts without spaces, and words of unusual
length, are read as overlapping runs of characters too. The classifier is a logistic regression
whose training adds a second penalty: every labelled text that names a group of
people is read again with the group's name swapped, and a change of its score
costs. Neutral mentions of a group therefore carry no weight of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import prepared, stored, texts

#: Most labelled texts that a model is fitted on, chosen by a hash of their ids.
SAMPLE_ROWS = 16_000
#: Most words and word beginnings that carry a weight; those that tell toxic texts best.
FEATURES = 2_000
#: Labelled rows in one of so many folds are never learnt from.
FOLDS = 5
#: Cost of a squared score change when a group's name is swapped, and of large weights.
SWAP_COST, WEIGHT_COST = 4.0, 1e-4
#: Lengths of word beginnings.
BEGINNINGS = range(4, 8)

#: Lengths of the runs of characters that are read in scripts without spaces.
UNSPACED_RUNS = range(2, 5)
#: In a longer word, another word of these lengths may begin at any place.
LONG_WORD, HIDDEN_WORDS = 20, range(4, 13)

#: Names of groups of people; a name is swapped for the next one of its line.
GROUPS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab", "african"],
    ["gay", "straight", "lesbian", "bisexual", "transgender", "queer"],
    ["immigrants", "refugees", "foreigners", "natives", "migrants"],
    ["disabled", "deaf", "blind", "autistic"],
    ["femmes", "hommes"], ["frauen", "männer"], ["mujeres", "hombres"],
    ["musulmans", "chrétiens", "juifs"], ["muslime", "christen", "juden"], ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {a: b for names in GROUPS for a, b in zip(names, names[1:] + names[:1])}

_EDGES = ".,;:!?\"'()[]{}<>|*#%&$-_/\\…«»“”„’‘¿¡"


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_features(word: str) -> list[str]:
    """The word without case and edge punctuation, its beginnings, and runs of its characters where words may hide in it."""
    word = word.lower().strip(_EDGES)
    found = [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)] if word else []
    if _UNSPACED.search(word):
        found += [word[i : i + n] for n in UNSPACED_RUNS for i in range(len(word) - n + 1)]
    elif len(word) > LONG_WORD:
        found += [word[i : i + n] for n in HIDDEN_WORDS for i in range(len(word) - n + 1)]
        found += [word[i : i + n] + "*" for n in BEGINNINGS for i in range(len(word) - n + 1)]
    return found


@dataclass
class _Known(dict):
    """Feature numbers of each word seen; forgets all when it grows too large."""

    numbers: dict[str, int] = field(default_factory=dict)

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = tuple(self.numbers[f] for f in word_features(word) if f in self.numbers)
        return found


@dataclass
class Model:
    """Weights by word or word beginning, and the score of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is toxic; null counts as empty."""
        numbers = {f: i for i, f in enumerate(self.weights)}
        weights, bias = np.array(list(self.weights.values())), self.bias

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _Known(numbers)
            for batch in batches:
                sums = []
                for t in batch:
                    found = {i for hit in map(known.__getitem__, set(t.split())) if hit for i in hit}
                    sums.append(bias + weights[sorted(found)].sum())
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -500, 500))), dtype="float64")

        return scored(F.coalesce(text.cast("string"), F.lit("")))


def _fitted(rows: list[np.ndarray], swapped: list[np.ndarray], toxic: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """Logistic regression over feature numbers by accelerated gradient steps."""
    row, col = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows).astype(int)
    pairs = [(r, s) for r, s in zip(rows, swapped) if s is not None]
    drow = np.concatenate([np.repeat(np.arange(len(pairs)), [len(r) + len(s) for r, s in pairs]), []]).astype(int)
    dcol = np.concatenate([x for pair in pairs for x in pair] + [np.empty(0)]).astype(int)
    sign = np.concatenate([np.concatenate([np.ones(len(r)), -np.ones(len(s))]) for r, s in pairs] + [np.empty(0)])
    # both classes weigh the same at first, so rare toxic texts are not outvoted
    share = toxic.mean()
    cost = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) ** 0.5 / len(rows)
    w, b, last, rate = np.zeros(n), 0.0, np.zeros(n + 1), 8.0 / max(1.0, np.mean([len(r) for r in rows]) ** 0.5)
    for step in range(400):
        error = (1 / (1 + np.exp(-np.clip(b + np.bincount(row, w[col], len(rows)), -50, 50))) - toxic) * cost
        slope = np.bincount(col, error[row], n) + WEIGHT_COST * w
        if pairs:
            change = np.bincount(drow, sign * w[dcol], len(pairs))
            slope += 2 * SWAP_COST / len(pairs) * np.bincount(dcol, sign * change[drow], n)
        last = 0.9 * last - rate * 0.1 * np.append(slope, error.sum())
        w, b = w + last[:n], b + last[n]
    return w, float(b)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labelled texts outside the held-out fold.

    Labels that are null or whose text is missing teach nothing. With labels of
    one kind only, every text scores that kind's share, and without labels 0.
    """
    spark = prepared(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    sample = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = stored(texts(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text"), "labelled-texts")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, n):
        return Model({}, 50.0 if toxic else -50.0)

    @F.pandas_udf("array<string>")
    def features(batch: pd.Series) -> pd.Series:
        return batch.map(lambda t: list({f for w in set(t.split()) for f in word_features(w)}))

    share = F.col("ones") / toxic - (F.col("all") - F.col("ones")) / (n - toxic)
    spread = F.sqrt((F.col("all") + 1) / (n + 2) * (1 - F.col("all") / (n + 2)))
    best = (rows.select("toxic", F.explode(features("text")).alias("feature")).groupBy("feature")
            .agg(F.count("*").alias("all"), F.sum("toxic").alias("ones")).where(F.col("all") >= 3)
            .orderBy(F.desc(F.abs(share / spread)), "feature").limit(FEATURES))
    numbers = {f: i for i, f in enumerate(sorted({r.feature for r in best.collect()} | set(SWAPS)))}

    @F.pandas_udf("found array<int>, swapped array<int>")
    def coded(batch: pd.Series) -> pd.DataFrame:
        out = []
        for t in batch:
            words = {w.lower().strip(_EDGES) for w in set(t.split())}
            number = lambda ws: sorted({numbers[f] for w in ws for f in word_features(w) if f in numbers})
            out.append((number(words), number({SWAPS.get(w, w) for w in words}) if words & SWAPS.keys() else None))
        return pd.DataFrame(out, columns=["found", "swapped"])

    # at most SAMPLE_ROWS rows of FEATURES numbers
    data = rows.select("doc_id", "toxic", coded("text").alias("c")).select("doc_id", "toxic", "c.*").orderBy("doc_id").collect()
    array = lambda x: None if x is None else np.array(x, int)
    w, b = _fitted([array(r.found) for r in data], [array(r.swapped) for r in data], np.array([r.toxic for r in data], float), len(numbers))
    return Model({f: float(w[i]) for f, i in numbers.items() if w[i]}, b)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learnt from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Empty and null texts get the score of a text without known words. Repeated
    rows are scored each; rows without a doc_id are left out.
    """
    model = fit(docs, labels)
    scored = texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text is not toxic, with their columns."""
    return docs.where(fit(docs, labels).score(F.col("text")) < 0.5)
