"""Operators that rest on statistics of whole tables, each against a plain version
on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm import decontamination, importance, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(seed: int, n: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 300, n))


@pytest.fixture(scope="module")
def target_rows() -> list[tuple]:
    """Benchmark items made up for the tests: long, short, empty, repeated and without an id."""
    return [(1, prose(1, 40)), (2, prose(2, 10)), (2, prose(3, 12)), (30, "Drei Wörter, nur"), (4, "one"), (5, ""), (6, None), (None, prose(4, 30)), (7, prose(1, 40)), (8, "a a a a a a a a a a a a")]


@pytest.fixture(scope="module")
def doc_rows(target_rows) -> list[tuple]:
    """Documents made up for the tests that hold items whole, in part, twice, or not at all."""
    long = target_rows[0][1].split()
    texts = [prose(10, 50), f"{prose(11, 30)}. {' '.join(long[5:15])}! {prose(12, 30)}", f"x {' '.join(long[5:14])} x", " ".join(long).upper(), f"{prose(2, 10)}\n{prose(2, 10)} {prose(3, 12)}",
             "drei WÖRTER nur", "drei wörter", "drei wÖrter nur one-one", "", None, " \n", "a " * 30, prose(13, 20_000) + " one", prose(4, 30), "x" * 50_000]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "one"), (3, " ".join(long).upper())]


@pytest.fixture(scope="module")
def tables(spark, doc_rows, target_rows):
    """Both tables with columns whose names the operators use themselves."""
    own = {c: F.lit("own") for c in ("row", "found", "start", "window", "length", "range", "able", "n_words")}
    return spark.createDataFrame(doc_rows, "doc_id long, text string").withColumns(own), spark.createDataFrame(target_rows, "item_id long, text string").withColumns(own)


def test_benchmark_passages_equal_a_plain_search(tables, doc_rows, target_rows):
    windows = {}
    for item, text in target_rows:
        own = words(text)
        for k in range(max(1, len(own) - 9)) if own and item is not None else ():
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(item))
    want = []
    for doc, text in doc_rows:
        own, hit, items = words(text), set(), set()
        for n in range(1, 11):
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want.append((doc, len(own), sorted(hit), sorted(items)))
    got = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in decontamination.benchmark_passages(*tables).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and sum(bool(w[3]) for w in want) >= 8


def test_no_benchmark_and_no_documents(tables):
    docs, target = tables
    assert {len(r.spans) + len(r["items"]) for r in decontamination.benchmark_passages(docs, target.where("false")).collect()} == {0}
    assert decontamination.benchmark_passages(docs.where("false"), target).count() == 0
    assert importance.importance_sample(docs, target.where("false")).count() == docs.count()
    assert importance.importance_sample(docs.where("false"), target).count() == 0


@pytest.mark.parametrize("longest, head", [(1, 1 << 16), (2, 1 << 16), (2, 3)])
def test_importance_equals_a_plain_count(tables, doc_rows, target_rows, monkeypatch, longest, head):
    """The buckets are the same whether most words are among the frequent ones or hardly any."""
    monkeypatch.setattr(importance, "HEAD", head)

    def buckets(text: str | None) -> list[int]:
        own = words(text)
        pairs = [f"{a} {b}" for a, b in zip(own, own[1:])] if longest == 2 else []
        return [zlib.crc32(f.encode()) % 50 for f in own + pairs]

    own, target = Counter(b for _, t in doc_rows for b in buckets(t)), Counter(b for _, t in target_rows for b in buckets(t))
    n, m = own.total() + 50, target.total() + 50
    want = []
    for doc, text in doc_rows:
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * n / ((own[b] + 1) * m))) for b in buckets(text))
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + (math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))) if doc is not None else 0)
        want.append([doc, len(buckets(text)), weight, score, None])
    able = sorted((w for w, (doc, text) in zip(want, doc_rows) if doc is not None and len(words(text)) >= 20), key=lambda w: (-w[3], w[0]))
    for place, row in enumerate(able[: len(able) // 2], 1):
        row[4] = place
    got = importance.importance_sample(*tables, longest=longest, buckets=50, share=0.5).collect()
    assert sorted(map(str, map(list, got))) == sorted(map(str, want))


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_a_plain_decomposition(spark, by_copies):
    """Made-up vectors, a third of them equal, with odd ones among them."""
    drawn = np.random.default_rng(5).normal(size=(900, 6)) * [9, 7, 5, 3, 2, 1]
    drawn[:300] = drawn[0]
    rows = [(i, v.tolist()) for i, v in enumerate(drawn.astype(np.float32))]
    odd = [(1000, None), (1001, []), (1002, [None] * 6), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [1.0]), (1006, [1e38] * 6)]
    vectors = spark.createDataFrame(rows + odd + [rows[5]], "vec_id long, embedding array<float>").withColumn("x", F.lit("own"))
    found = whitening.whitened(vectors, by_copies=by_copies).toPandas()
    x = np.floor(256 * drawn.astype(np.float32).astype(float)).astype(int)
    fit = np.concatenate([x, x[5:6]]) if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * 901 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for component, own in found.groupby("component"):
        place = (x[own.vec_id] - sums / n) @ axes[:, -component] / values[-component] ** 0.5
        assert min(np.abs(place - own.whitened).max(), np.abs(place + own.whitened).max()) < 1e-9
        assert np.allclose(own.explained, values[-component] / values.sum())
        assert [int(d) for d in own.deviation] == [int(((n * x[i] - sums) ** 2).sum()) for i in own.vec_id]


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r.whitened, r.deviation, r.identity_error) for r in whitening.whitened(same).collect()} == {(0.0, 0, 1.0)}
    assert whitening.whitened(same.where("false")).count() == 0
