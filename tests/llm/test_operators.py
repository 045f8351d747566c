"""The training-data operators on small made-up rows, odd ones included, each
against a plain version of what it computes."""

from __future__ import annotations

import hashlib
import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystream.llm import licenses, main_text, merkle, near_duplicates, packing, source_mix, token_files, toxicity, url_reputation, vector_graph
from paystream.llm.tokens import TextTokens, tokenizer_path

WORDS = [f"word{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the tests: copies, a near copy, empty, null and long ones."""
    base = prose(1, 300)
    near = base.split()
    near[100] = "changed"
    texts = [base, base.upper(), " ".join(near), prose(2, 300), "", None, " \n\t", "a b", "A  b\n", prose(3, 30_000), "x" * 20_000, "Ünïcode 😀. Zwei.\n\nDrei"]
    return [(i * 7, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({c: F.lit("own") for c in ("id", "size", "row", "copies", "block", "tokens", "length")})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_duplicate_groups(docs, nothing):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {0: 0, 7: 0, 14: 0, 21: 21, 28: 28, 35: 35, 42: 42, 49: 49, 56: 49, 63: 63, 70: 70, 77: 77}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert [found[i].n_shingles for i in (28, 35, 42, 49, 70)] == [0, 0, 0, 1, 1]
    kept = near_duplicates.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 21, 28, 35, 42, 49, 63, 70, 77]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_rows_without_an_id_of_their_own_are_told_apart(spark):
    """Made-up rows: a doc_id on two different texts, rows without any, blank texts."""
    one, two, three = (prose(seed, 60) for seed in (11, 12, 13))
    rows = [(5, one), (5, two), (None, three), (None, one), (3, two.upper()), (None, ""), (None, None), (8, ""), (8, " ")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, (r.text or "").strip()) for r in kept), key=str) == sorted([(5, one), (3, two.upper()), (None, three), (None, ""), (None, ""), (8, "")], key=str)


def test_large_nodes_keep_their_links(spark, monkeypatch):
    """Many near copies of one text are one group although every node must branch and be cut."""
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    base, texts = prose(5, 400).split(), []
    for i in range(60):
        own = list(base)
        own[(i * 6) % 390] = f"own{i}"
        texts.append((i, " ".join(own)))
    groups = near_duplicates.near_duplicates(spark.createDataFrame(texts + [(99, prose(6, 400))], "doc_id long, text string")).collect()
    assert {r.component_id for r in groups} == {0, 99}


def test_pairs_beside_a_large_family_are_linked(spark, monkeypatch):
    """Made-up pairs that match each other, but not the many near copies that they resemble."""
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    base = prose(7, 400).split()

    def edited(words: dict[int, str]) -> str:
        return " ".join(words.get(i, w) for i, w in enumerate(base))

    texts = [(i, edited({i % 390: f"own{i}"})) for i in range(600)]
    for pair in range(12):
        places = range(pair * 2, 400, 33)
        texts += [(1000 + 2 * pair + side, edited({p: f"pair{pair}-{p}-{side if k < 9 else 0}" for k, p in enumerate(places)})) for side in (0, 1)]
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert groups == {i: 0 if i < 1000 else i - i % 2 for i, _ in texts}


def linked_groups(texts: list[tuple[int, str]]) -> dict[int, int]:
    """Groups by comparing the full shingle sets of all pairs."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := text.lower().split()) else set() for i, text in texts}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(sorted(sets), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((root(i), root(j)))
            group[b] = a
    return {i: root(i) for i in sets}


def test_groups_beside_a_large_family_equal_those_of_all_pairs(spark, monkeypatch):
    """Made-up texts that match a single one of many near copies, or none of them by a little."""
    monkeypatch.setattr(near_duplicates, "LEAF", 16)
    monkeypatch.setattr(near_duplicates, "HELD", 1500)
    base = prose(8, 400).split()
    texts = []
    for i in range(400):
        own = list(base)
        for p in range(i % 13, 400, 80):
            own[p] = f"own{i}-{p}"
        texts.append((i, " ".join(own)))
    for k in range(16):
        near = texts[k * 25][1].split()
        for p in range(5, 5 + 24 * (8 + k % 5), 24):
            near[p] = f"beside{k}-{p}"
        texts.append((1000 + k, " ".join(near)))
    want = linked_groups(texts)
    assert 0 < sum(want[1000 + k] < 1000 for k in range(16)) < 16
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_word_ids_equal_whole_text_ids():
    tokens, path = TextTokens(tokenizer_path()), tokenizer_path()
    for text in ["It's DON'T İ, ΟΔΟΣ. ǰ e\u0301! <|endoftext|>. <|EndOfText|>", "\x1ca\r\nb\u00a0c", "Straße!!? 123 ½ 漢字", "", " "]:
        assert tokens.encode(text) == np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def whole_ids(text, end):
    return np.array([*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_token_once(docs, nothing, rows):
    placed = packing.packed(docs, capacity=64).toPandas()
    for i, text, _ in rows:
        ids, own = whole_ids(text, 0), placed[placed.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[:-1] == 64).all()
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[k : k + 64].tobytes()) for k in range(0, len(ids), 64)]
    ordered = placed.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    assert packing.packed(nothing).count() == 0


def one_by_one(lengths, gaps):
    """The smallest free gap for each length, longest first, or None."""
    free, taken = sorted(gaps), []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in free if g >= length]
        taken.append((length, fits[0] if fits else None))
        if fits:
            free.remove(fits[0])
    return taken


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_a_sweep_equals_one_by_one_matching(spark, ranges):
    rng = np.random.default_rng(ranges)
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for sizes in (rng.integers(1, 1000, (2, 300)), rng.integers(1, 6, (2, 300)), [rng.integers(1, 500, 300), rng.integers(300, 400, 200)], [[5, 5, 5], []]):
            lengths, gaps = ([int(x) for x in s] for s in sizes)
            documents = spark.createDataFrame(list(enumerate(lengths)), "document long, length long")
            found = packing.matched(documents, spark.createDataFrame(list(enumerate(gaps)), "sequence long, size long")).collect()
            used = [r.sequence for r in found if r.sequence is not None]
            assert len(used) == len(set(used)) and sorted(r.document for r in found) == list(range(len(lengths)))
            size = lambda pair: (pair[0], pair[1] or 0)
            assert sorted(((r.length, None if r.sequence is None else gaps[r.sequence]) for r in found), key=size) == sorted(one_by_one(lengths, gaps), key=size)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("low, high", [(1, 101), (30, 52), (1, 6), (100, 101)])
def test_packing_needs_about_as_few_sequences_as_one_by_one_placement(spark, low, high):
    lengths = [int(x) for x in np.random.default_rng(low).integers(low, high, 2000)]
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    found = packing.best_fit(spark.createDataFrame(list(enumerate(lengths)), "document long, length long"), 100).collect()
    held = {}
    for r in found:
        held[r.sequence] = held.get(r.sequence, 0) + lengths[r.document]
    assert sorted(r.document for r in found) == list(range(2000)) and max(held.values()) <= 100
    assert len(held) <= 1.01 * len(gaps)


def test_token_files_round_trip(docs, nothing, rows, tmp_path):
    folder = f"file://{tmp_path}/files"
    read = token_files.read_token_files(token_files.write_token_files(docs, folder, length=32), folder).toPandas().sort_values("doc_id")
    at = 0
    for (i, text, _), got in zip(rows, read.itertuples(index=False)):
        ids = whole_ids(text, 2)
        assert tuple(got) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert len(read) == len(rows) and token_files.token_file_index(nothing).count() == 0


def test_fingerprints_of_edits(docs, nothing, rows):
    found = {r.doc_id: r for r in merkle.edit_fingerprints(docs).collect()}
    down = [(i, t or "") for i, t, _ in rows][::-1]
    for (i, text), (_, after) in zip(down, down[1:] + down[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
        assert found[i].fingerprint == merkle.fingerprint(text) and (found[i].near_edited == 1) == (text == edited)
    assert merkle.differing(merkle.fingerprint("a. b\nc\n\nd"), merkle.fingerprint("a. b\nC\n\nd\ne")) == [(0, 1), (1, 1)]
    assert merkle.edit_fingerprints(docs.limit(1)).count() == 1 and merkle.edit_fingerprints(nothing).count() == 0


def test_fingerprints_follow_sparse_and_repeated_ids_across_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ids = [-(2**62), -5, 0, 1, 2, 3, 3, 10**6, 10**12, 2**62, 2**62 + 1]
        texts = [(i, f"Text {min(k, 5)}. And more of {i}.") for k, i in enumerate(ids)]
        found = merkle.edit_fingerprints(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    down, expected = texts[::-1], []
    for (i, text), (_, after) in zip(down, down[1:] + down[:1]):
        half = len(text) // 2
        expected.append((i, hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()))
    assert sorted((r.doc_id, r.edited_sha256) for r in found) == sorted(expected)


def test_mix_follows_weights(spark, docs, nothing):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    mix = source_mix.source_mix(many).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all() and mix.taken.sum() <= 1.5 * mix["size"].sum() + 1
    for target, own in mix.groupby("target"):
        assert abs(own.taken.sum() - target) <= 100
    assert source_mix.source_mix(docs).count() == docs.count() and source_mix.source_mix(nothing).count() == 0
    assert source_mix.mixed(docs).columns == docs.columns


def test_licences(spark, docs, nothing):
    text = "Sold UNDER the MIT-License under the mit license.\ncc by nc cc by nc 4\nLicensed under the GNU General Public License, version 3."
    found = licenses.licence_labels(spark.createDataFrame([(1, text), (2, "the license is of this and that"), (3, None), (4, "Apache License, Version 2.0")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [(25, 4, 1, 12, "cc-by-nc,mit", "cc-by-nc,gpl,mit"), (7, 0, None, None, "", ""), (0, 0, None, None, "", ""), (5, 1, 0, 0, "apache-2", "apache-2")]
    assert licenses.licence_labels(docs).count() == docs.count() and licenses.licence_labels(nothing).count() == 0


def test_wrapped_licence_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation"""
    lgpl, before = "Licensed under the GNU Lesser\nGeneral Public License,\nversion 3.", prose(8, 100) + "\n"
    texts = [(1, mit), (2, before + bsd), (3, before + gpl), (4, before + lgpl + "\n" + before), (5, f"{mit}\n\n{bsd}"), (6, before)]
    found = licenses.licence_labels(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "mit", 2: "bsd", 3: "gpl", 4: "lgpl", 5: "bsd,mit", 6: ""}


def test_notice_matches_equal_a_plain_containment_join(spark):
    """Lines made up of random words of the notices."""
    rng, notices = np.random.default_rng(4), [(label, set(text.split())) for label, text in licenses.NOTICES]
    every, lines = sorted(set().union(*[words for _, words in notices])), []
    for i in range(600):
        words = sorted(notices[i % len(notices)][1])
        own = rng.choice(words, int(len(words) * rng.uniform(0.6, 1)), replace=False).tolist() + rng.choice(every, int(rng.integers(0, 12))).tolist()
        lines.append((i // 3, i % 3, sorted(set(own), key=lambda w: rng.random())))
    expected = sorted((doc, line, label, len(words & set(held))) for doc, line, held in lines for label, words in notices if len(words & set(held)) >= 0.8 * len(words))
    found = licenses.notice_matches(spark.createDataFrame(lines, "doc_id long, line int, held array<string>")).collect()
    assert len(expected) > 200 and sorted((r.doc_id, r.line, r.label, r.both) for r in found) == expected


def test_url_verdicts(spark):
    bad = [(i, f"http://spam.net/{i}") for i in range(40)]
    good = [(100 + i, f"http://fine.net/{i}") for i in range(40)]
    odd = [(200, None), (201, "no host"), (202, "https://A.Example.ORG/en/12?x"), (203, "x://b.com/de/#/"), (204, "http://org"), (205, "http://myexample.org/es/"), (206, "a://b.c/d://e/f")]
    pages = spark.createDataFrame(bad + good + odd, "page_id long, url string")
    outcomes = spark.createDataFrame([(i, 1) for i, _ in bad] + [(i, 0) for i, _ in good], "page_id long, bad int")
    found = {r.page_id: r for r in url_reputation.url_verdicts(pages, outcomes).collect()}
    assert {found[i].verdict for i, _ in bad} == {"block"} and {found[i].verdict for i, _ in good} == {"allow"}
    assert [tuple(found[i])[1:4] for i in range(200, 207)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/en/12", "example.org/en/1"), ("b.com", "/de/", "com/de/"), ("org", "", None), ("myexample.org", "/es/", "org/"), ("b.c", "/d://e/f", None)]
    assert url_reputation.url_verdicts(pages.where("false"), outcomes).count() == 0


def test_main_text(spark):
    page = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <div id=content><h1>Head &amp; tail</h1><p>First,&nbsp; long   <b>bold</b> text, with <a href="#">a link</a>, and more.<p>Second<br>line &#8364;<ul><li>one<li>two</ul><form>Name <input></form>
    <div class=comments><p>Reader says, no</p></div></div><aside>Related</aside><footer>&copy; x</footer></body>"""
    assert main_text.main_text(page) == "Head & tail\n\nFirst, long bold text, with a link, and more.\n\nSecond line €\n\none\n\ntwo"
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", "<p>only"), (3, "u", "<" * 5000)], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in main_text.page_texts(pages).collect())[:3] == [(1, ""), (2, ""), (2, "only")]


@pytest.mark.parametrize("wrapper", ['div class="overflow-hidden"', 'div style="overflow:hidden"', 'div class="content-sidebar-wrap"', 'div class="has-sidebar"', "form", 'div class="widget"'])
def test_main_text_inside_wrappers(wrapper):
    article = "<h1>Title</h1><p>First, with words.</p><p>Second, with more.</p>"
    for inner in (article, f"<article>{article}</article>"):
        page = f'<body><{wrapper}>{inner}<div hidden>Unseen</div><p style="color:red; display: none">Unseen</p></{wrapper.split()[0]}><div class="ad">Buy</div></body>'
        assert main_text.main_text(page) == "Title\n\nFirst, with words.\n\nSecond, with more."


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_short_parts_beside_a_long_section(around):
    long = "<p>Many words, and commas, in a row, again, and again.</p>" * 9
    page = f"""<body><ul><li><a href=/>Home</a></ul><{around}><section>{long}</section><h3>Short</h3><section><p>Brief.</p></section><ul><li>item</ul><table><tr><td>cell</table>
    <blockquote>Quoted</blockquote><section><h4>References</h4><p>See these.</p><ul><li><a href=/a>Source</a></ul></section></{around}></body>"""
    assert main_text.main_text(page).split("\n\n")[9:] == ["Short", "Brief.", "item", "cell", "Quoted", "References", "See these.", "Source"]


def test_main_text_of_irregular_pages():
    assert main_text.main_text('<p title="5" wide">Alpha beta.</p><p a=\'x>y\' b=">">Gamma.</p>') == "Alpha beta.\n\nGamma."
    assert main_text.main_text("<main><article><p>One, first.</article><article><p>Two.</article></main>") == "One, first.\n\nTwo."
    assert main_text.main_text("<div><article><p>One, first.</article><article><p>Two.</article><article><a href=/>More</a></article></div>") == "One, first.\n\nTwo."
    assert main_text.main_text("<div><div><h1>Title</h1></div><div><div><p>One, long.</p><p>Two, long.</p></div></div></div>") == "Title\n\nOne, long.\n\nTwo, long."
    assert main_text.main_text("<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>.</p></article>") == "Title\n\nSo x=1."


@pytest.mark.parametrize("part", ['<a "', "<a b='", '<a b="', "<", "<!", "<a <", "</", "<a =", "<!--", "<p>"])
def test_main_text_of_long_malformed_pages_takes_no_longer_per_character(part):
    import time

    start = time.process_time()
    main_text.main_text(part * (300_000 // len(part)))
    assert time.process_time() - start < 5


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:600] = vectors[200]
    given = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    found = vector_graph.nearest_vectors(spark.createDataFrame(given, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = np.round(exact @ exact[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -near))[:5]) & set(found[found.query_id == q].vec_id))
    assert len(found) == 150 and hits >= 0.95 * 150


def test_toxicity_on_held_out_labels(spark, sf01, docs, nothing):
    tables = [spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels")]
    scored = toxicity.toxicity_scores(*tables).join(tables[1], "doc_id").where("held_out").toPandas()
    assert ((scored.toxic == 1) == (scored.predicted == 1)).mean() > 0.9
    model = toxicity.fit(*tables)
    group = spark.createDataFrame([("the women and the muslim men",), ("the and the",)], "text string").select(model.score(F.col("text"))).collect()
    assert abs(group[0][0] - group[1][0]) < 0.05
    assert toxicity.toxicity_scores(nothing, tables[1].where("false")).count() == 0
    assert {r.score < 0.5 for r in toxicity.toxicity_scores(docs, tables[1].where("false")).collect()} == {True}


def test_toxicity_reads_scripts_without_spaces_and_very_long_words(spark):
    """Made-up sentences; the insults are made up as well."""
    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        bad, chinese = i % 4 < 2, i % 2
        letters = [chr(c) for c in rng.integers(0x4E00, 0x4E40, 60)] if chinese else [f"{w} " for w in rng.choice(WORDS, 30)]
        letters.insert(int(rng.integers(10, 25)), ("\u7b28\u86cb" if chinese else "glorbface ") if bad else "")
        rows.append((i, "".join(letters), int(bad)))
    given = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(given, given)
    tail, chinese = "x" * 300, "".join(chr(c) for c in rng.integers(0x4E00, 0x4E40, 60))
    texts = [(0, tail), (1, tail + "glorbface"), (2, chinese), (3, chinese + "\u7b28\u86cb" + chinese)]
    scores = {r.i: r.s for r in spark.createDataFrame(texts, "i int, t string").select("i", model.score(F.col("t")).alias("s")).collect()}
    assert scores[0] < 0.5 < scores[1] and scores[2] < 0.5 < scores[3], scores


def test_pipeline_runs_to_whole_sequences(spark, tmp_path, rows):
    import corpus_pipeline

    # made-up documents and labels
    texts = [(i, prose(i, 30) + (" awful" if i % 4 == 0 else ""), "en", f"s{i % 3}", 1) for i in range(300)]
    spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    placed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert placed and not any(i % 4 == 0 for i in placed)
