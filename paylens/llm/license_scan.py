"""Licences in texts, found through the rarest licence words of each text.

``licences/`` holds whole licences, one passage a line, without the names and years that
differ from holder to holder. Of each passage's words that a text has, the rarest are looked
up. Where two of them stand as far apart as in the passage, the passage is laid over the text
and the words that agree are counted. A licence is found if most of its words agree and the
text has the phrase in its file's first line.

Short mentions of a licence are known by a phrase, which is found by its two rarest words in
the same way and compared as a whole. Rarity is counted over all texts that are scanned.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases whose places are counted, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices; each names one licence.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "the apache license version 2 0": "apache-2.0",
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
}
# Part of a licence's words that must stand in place.
FOUND = 0.7
# The words of a passage that are looked up.
_ANCHORS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def licences() -> dict[str, list[list[str]]]:
    """The words of each licence's phrase and of its passages, by label."""
    files = sorted(Path(__file__).with_name("licences").glob("*.txt"))
    return {f.stem: [re.findall("[a-z0-9]+", line.lower()) for line in f.read_text("utf-8").splitlines()] for f in files}


def _words(text: str) -> Column:
    spaced = F.regexp_replace(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    trimmed = F.trim(spaced)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def scanned(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """(row, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``row`` is a struct of the columns in ``carry``. ``n_base`` counts the places of
    ``BASE`` phrases, ``first_word`` and ``last_word`` are their smallest and largest
    start. ``labels`` are those of all phrases and licences found. ``score`` is the part of a whole
    licence that the text has word for word, at least ``FOUND``; 0.5 for a text with a phrase only, 0.25
    for one that only has both rare words of a phrase, else 0. A NULL or empty text has
    no words; texts of any length are read whole. Every text is judged on its own, so
    repeated rows give repeated results, and an empty table gives none.
    """
    phrases = {p: p.split() for p in [*BASE, *NOTICES]}
    whole = licences()
    vocabulary = sorted({w for words in [*phrases.values(), *(p for passages in whole.values() for p in passages)] for w in words})
    split = docs.select(F.struct(*carry).alias("row"), _words(text_col).alias("words"))
    holding = split.select(F.explode(F.array_intersect("words", _array(vocabulary))).alias("word")).groupBy("word").count()
    documents = {r.word: r["count"] for r in holding.collect()}
    rare = {}
    for phrase, words in phrases.items():
        first, second = sorted(range(len(words)), key=lambda i: (documents.get(words[i], 0), -i))[:2]
        rare[phrase] = (first, second)
    index = sorted({phrases[p][i] for p, two in rare.items() for i in two})

    at = F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains(_array(index), w), F.struct(w.alias("word"), i.alias("at")))), lambda x: x.isNotNull()
    )
    found = split.withColumn("hits", F.when(F.arrays_overlap("words", _array(index)), at))
    found = found.withColumn("parts", _parts_in_place(whole, documents))

    def starts(phrase: str, i: int) -> Column:
        """Where the phrase would start, for each place of its word ``i``."""
        return F.transform(F.filter("hits", lambda h: h["word"] == phrases[phrase][i]), lambda h: h["at"] - i)

    def places(phrase: str) -> Column:
        words = phrases[phrase]
        same = lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == _array(words))
        return F.coalesce(F.filter(F.array_intersect(*(starts(phrase, i) for i in rare[phrase])), same), F.array().cast("array<int>"))

    def both_rare(phrase: str) -> Column:
        first, second = (F.array_contains("words", phrases[phrase][i]) for i in rare[phrase])
        return first & second

    found = found.withColumn("places", F.array(*[places(p) for p in phrases]))
    base = F.flatten(F.slice("places", 1, len(BASE)))
    complete = reduce(lambda a, b: a | b, (F.size(F.col("places")[i]) > 0 for i in range(len(phrases))))
    partly = F.when(F.col("hits").isNotNull() & reduce(lambda a, b: a | b, map(both_rare, phrases)), 0.25).otherwise(0.0)
    mentioned = F.when(complete, 0.5).otherwise(partly)
    labels = [(F.size(F.col("places")[i]) > 0, (BASE | NOTICES)[p]) for i, p in enumerate(phrases)]
    labels += [(F.col("parts")[i] >= FOUND, label) for i, label in enumerate(whole)]
    return found.withColumn("base", base).select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"),
        F.array_max("base").cast("long").alias("last_word"),
        _joined(labels[: len(BASE)]).alias("base_labels"),
        _joined(labels).alias("labels"),
        F.greatest(mentioned, F.array_max(F.filter("parts", lambda part: part >= FOUND))).alias("score"),
    )


def _parts_in_place(whole: dict[str, list[list[str]]], documents: dict[str, int]) -> Column:
    """For each licence, the part of its words that ``words`` has in place; NULL for a text
    without the licence's phrase."""

    def in_place(passage: list[str]) -> Column:
        """How many words agree where the passage fits best."""
        once = sorted((w for w in passage if passage.count(w) == 1), key=lambda w: (documents.get(w, 0), w))
        anchors = F.slice(F.array_intersect(_array(once), "words"), 1, _ANCHORS)
        placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
        standing = _computed_once(anchors, lambda rare: F.filter(placed, lambda h: F.array_contains(rare, h["word"])))
        starts = F.transform(standing, lambda h: h["at"] - F.array_position(_array(passage), h["word"]).cast("int") + 1)
        # Two anchors at one distance give one start twice.
        twice = lambda sorted_starts: F.filter(sorted_starts, lambda s, i: (i > 0) & (F.get(sorted_starts, i - 1) == s))
        agreed = F.array_distinct(_computed_once(F.array_sort(starts), twice))
        same = lambda start: F.size(F.filter(_array(passage), lambda w, i: F.get("words", start + i) == w))
        return F.coalesce(F.array_max(F.transform(agreed, same)), F.lit(0))

    def part(phrase: list[str], *passages: list[str]) -> Column:
        total = reduce(lambda a, b: a + b, map(in_place, passages))
        rarest = min(phrase, key=lambda w: (documents.get(w, 0), w))
        text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
        has_phrase = F.array_contains("words", rarest) & text.contains(f" {' '.join(phrase)} ")
        return F.when(has_phrase, total / sum(map(len, passages)))

    return F.array(*[part(*passages) for passages in whole.values()])


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, for a ``use`` that refers to the value for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _array(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _joined(labels: list[tuple[Column, str]]) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(found, F.lit(name)) for found, name in labels])))), ",")
