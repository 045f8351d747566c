"""Licence notices in documents: exact phrases, and near copies of known notices.

Near copies are found by an exact set-similarity join between the lines of all
documents and the notices below. As notices are often wrapped, overlapping windows
of words that run across line breaks are joined like lines. A line matches when it holds at least 80% of a
notice's words. The words of the notices are put in order of how many lines hold
them, rarest first. A matching line must hold one of a notice's first few words
in this order, must have enough words, and must have enough words left behind the
last of the first few that it shares, so nearly all lines drop out before any sets
are compared.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.tables import stored, texts

#: Share of a notice's different words that a line must hold.
CONTAINED = 0.8

#: Words of a window over a text, and from one window's start to the next: a notice of up to 36 words lies whole in one.
WINDOW, STEP = 48, 12

#: Phrases whose every place is counted, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Opening or characteristic sentences of common licence notices, lower-case words only.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]

_VOCABULARY = sorted({w for _, text in NOTICES for w in text.split()})

#: What parts words: every ASCII character but letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number, first and last start of a phrase; every word has a space on each side."""
    parts = F.split(words, "  ".join(phrase.split()).join("  "))
    number = (F.size(parts) - 1).cast("long")
    first = F.floor(_spaces(F.element_at(parts, 1)) / 2)
    last = F.floor((_spaces(words) - _spaces(F.element_at(parts, -1))) / 2) - len(phrase.split())
    return number, F.when(number > 0, first), F.when(number > 0, last)


def _phrases(docs: DataFrame) -> DataFrame:
    words = docs.select("doc_id", F.concat(F.lit(" "), F.trim(F.regexp_replace("text", _GAP, "  ")), F.lit(" ")).alias("cased"))
    hinted = words.select("doc_id", F.when(F.col("cased") != "  ", F.floor(_spaces(F.col("cased")) / 2)).otherwise(0).alias("n_words"),
                          F.when(F.col("cased").rlike("(?i) (license|nc) "), F.translate("cased", _UPPER, _LOWER)).otherwise("  ").alias("words"))
    found = [_phrase_places(F.col("words"), p) for p in PHRASES]
    labels = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for (n, _, _), label in zip(found, PHRASES.values())]))))
    return hinted.select("doc_id", "n_words", reduce(Column.__add__, [n for n, _, _ in found]).alias("n_base"),
                         F.least(*[a for _, a, _ in found]).alias("first_word"), F.greatest(*[b for _, _, b in found]).alias("last_word"), labels.alias("base"))


def notice_matches(lines: DataFrame) -> DataFrame:
    """``doc_id, line, label, words, need, both``: every notice of which a line holds enough words.

    ``lines`` has ``doc_id, line, held``; held are the line's different words that any notice has.
    """
    # no more rows than the notices have words
    often = {r["word"]: r["count"] for r in lines.select(F.explode("held").alias("word")).groupBy("word").count().collect()}
    rarest = sorted(_VOCABULARY, key=lambda w: (often.get(w, 0), w))
    index = []
    for notice, (label, text) in enumerate(NOTICES):
        words = sorted(set(text.split()), key=rarest.index)
        need = math.ceil(CONTAINED * len(words))
        index += [(notice, label, words, need, place, word) for place, word in enumerate(words[: len(words) - need + 1])]
    index = lines.sparkSession.createDataFrame(index, "notice int, label string, words array<string>, need int, place int, word string")
    ranked = lines.select("doc_id", "line", F.array_intersect(F.array(*map(F.lit, rarest)), "held").alias("held"))
    met = (ranked.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(index), "word").where(F.size("held") >= F.col("need"))
           .groupBy("doc_id", "line", "held", "notice").agg(F.first("label").alias("label"), F.first("words").alias("words"), F.first("need").alias("need"),
                                                            F.count("*").alias("shared"), F.max("at").alias("at"), F.max("place").alias("place")))
    # both sides are in one order, so what they share further on lies behind the last shared word on each
    behind = F.least(F.size("held") - F.col("at"), F.size("words") - F.col("place")) - 1
    return (met.where(F.col("shared") + behind >= F.col("need"))
            .withColumn("both", F.size(F.array_intersect("held", "words"))).where(F.col("both") >= F.col("need")))


def _notices(docs: DataFrame) -> DataFrame:
    """``noticed, near, contained``: the notices that lines of a document hold."""
    vocabulary = F.array(*map(F.lit, _VOCABULARY))
    sets = [sorted(set(text.split())) for _, text in NOTICES]
    least = min(math.ceil(CONTAINED * len(s)) for s in sets)
    # only words of notices can count; a text without enough of them for any notice can't hold one in a part
    held = F.array_intersect(F.split(F.lower("text"), _GAP), vocabulary)
    # as an array's element, the held words are computed once for all notices
    able = F.exists(F.array(held), lambda h: reduce(Column.__or__, [F.size(F.array_intersect(h, F.array(*map(F.lit, s)))) >= math.ceil(CONTAINED * len(s)) for s in sets]))
    some = stored(docs.where(able).select("doc_id", "text"), "noticed")
    words = some.select("doc_id", F.filter(F.split(F.lower("text"), _GAP), lambda w: w != "").alias("words"))
    windows = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(STEP)), lambda i: F.slice("words", i + 1, WINDOW))
    parts = (some.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "raw")).select("doc_id", "line", F.split(F.lower("raw"), _GAP).alias("part"))
             .union(words.select("doc_id", F.posexplode(windows).alias("line", "part")).withColumn("line", -1 - F.col("line"))))
    lines = stored(parts.select("doc_id", "line", F.array_intersect("part", vocabulary).alias("held")).where(F.size("held") >= least), "lines")
    met = notice_matches(lines)
    # a notice that is met only by the words of a better matching one doesn't count
    found = met.groupBy("doc_id", "line").agg(F.collect_list(F.struct("both", (F.col("both") / F.size("words")).alias("share"), "label", "words", "need")).alias("found"))
    better = F.expr("filter(found, m -> NOT exists(found, o -> struct(o.both, o.share, o.label) > struct(m.both, m.share, m.label)"
                    " AND size(array_intersect(o.words, m.words)) >= m.need))")
    best = found.select("doc_id", F.explode(better).alias("best"))
    return best.groupBy(F.col("doc_id").alias("noticed")).agg(F.collect_set("best.label").alias("near"), F.max("best.share").alias("contained"))


def licence_labels(docs: DataFrame) -> DataFrame:
    """Licences that every document names.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: places of the phrases, counted in words from 0, their labels, and
    the labels of phrases and notices together, sorted and joined by commas.
    score is 1 for a phrase, else the share of the notice's words found. Null
    and empty texts have no words and no labels. Rows that repeat a doc_id share
    the labels of notices; rows without a doc_id are left out.
    """
    docs = texts(docs)
    both = _phrases(docs).join(_notices(docs), F.col("doc_id") == F.col("noticed"), "left")
    every = F.array_sort(F.array_union("base", F.coalesce("near", F.array().cast("array<string>"))))
    return both.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
                       F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))
