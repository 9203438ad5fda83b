"""License scans: a positional index of licence notices, looked up by each notice's rarest words.

Words that the corpus uses a lot ("under", the German "mit") would open almost every notice in
every file, so the scan first counts in how many documents each notice word stands. The index then
lists every notice under the word of its key phrase with the highest inverse document frequency,
together with the word's position in the notice and the positions of its next rarest words.

A file looks up only its words that the index lists. A word found at place i that stands at
position p in a notice puts the notice's start at i - p; the other rare words must stand at their
places from that start, and then the notice's key phrase must stand there word by word.

Short notices are their own key phrase, so every place where one stands is found. Longer notices
may differ outside the key phrase; the share of their words that match is the score. The index is
one constant value, so more notices make it longer but add no columns and no steps. All of it is
DataFrame expressions on the document's own row: no shuffle, however often a notice is repeated.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import ascii_lower

#: Runs of ASCII letters (lower-cased), digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words per notice that have to agree on where the notice starts.
LOOKUP_WORDS = 2
#: The index: a rare word's notices. ``position`` is the word's own place in the notice, ``others`` are further rare words.
INDEX = """map<string, array<struct<
    label: string, is_reference: boolean, position: int, others: array<struct<word: string, position: int>>,
    words: array<string>, key: array<string>, key_start: int>>>"""


@dataclass(frozen=True)
class Notice:
    """A licence notice: its words, and the key phrase inside them that must stand exactly."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_start(self) -> int:
        size = len(self.key.split())
        return next(i for i in range(len(self.words)) if self.words[i : i + size] == self.key.split())


def phrase(label: str, text: str) -> Notice:
    """A notice that only counts when it stands word by word."""
    return Notice(label, text, text)


#: Short references whose places are counted.
REFERENCES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: Opening sentences of common licences and their standard notices.
NOTICES = (
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "free of charge to any person obtaining a copy"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
           "for any purpose with or without fee"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    # Standard file headers of the GNU licences.
    phrase("gpl-3", "gnu general public license as published by the free software foundation either version 3 of the license"),
    phrase("gpl-3", "gnu general public license version 3 as published by the free software foundation"),
    phrase("gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license"),
    phrase("gpl-2", "gnu general public license as published by the free software foundation version 2 of the license"),
    phrase("gpl-2", "gnu general public license version 2 as published by the free software foundation"),
    phrase("lgpl", "gnu lesser general public license as published by the free software foundation"),
    phrase("agpl-3", "gnu affero general public license as published by the free software foundation"),
    # Titles of licence texts.
    phrase("gpl-3", "gnu general public license version 3 29 june 2007"),
    phrase("gpl-2", "gnu general public license version 2 june 1991"),
    phrase("lgpl", "gnu lesser general public license version"),
    phrase("agpl-3", "gnu affero general public license version 3"),
    phrase("mpl-2", "mozilla public license version 2 0"),
    phrase("epl-2", "eclipse public license v 2 0"),
    phrase("epl-2", "eclipse public license version 2 0"),
    phrase("bsl-1", "boost software license version 1 0"),
    # Creative Commons licences by their short and full names.
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-sa", "creative commons attribution sharealike"),
    phrase("cc-by-sa", "creative commons attribution share alike"),
    phrase("cc-by-nc", "creative commons attribution noncommercial"),
    phrase("cc-by-nc", "creative commons attribution non commercial"),
    phrase("cc0", "cc0 1 0 universal"),
    # Tags in source files, "SPDX-License-Identifier:" and the licence's identifier.
    *[phrase(label, f"spdx license identifier {words}") for label, words in (
        ("agpl-3", "agpl 3 0"), ("apache-2", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("bsl-1", "bsl 1 0"),
        ("cc0", "cc0 1 0"), ("epl-2", "epl 2 0"), ("gpl-2", "gpl 2 0"), ("gpl-3", "gpl 3 0"), ("isc", "isc"), ("lgpl", "lgpl 2 1"),
        ("lgpl", "lgpl 3 0"), ("mit", "mit"), ("mpl-2", "mpl 2 0"), ("unlicense", "unlicense"),
    )],
)


def _words(text: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def document_frequency(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows each word of the notices' vocabulary stands; at most one row per vocabulary word."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    # Outer, as a plain explode adds a filter that splits every text into words a second time.
    found = docs.select(F.explode_outer(F.array_intersect(_words("text"), known)).alias("word")).where("word is not null")
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def lookup_positions(notice: Notice, idf: dict[str, float], count: int = LOOKUP_WORDS) -> list[int]:
    """Where the notice's rarest words stand in it; the key phrase's own rarest word comes first."""
    start, size = notice.key_start, len(notice.key.split())
    by_rarity = sorted(range(len(notice.words)), key=lambda i: (-idf[notice.words[i]], i))
    first = next(i for i in by_rarity if start <= i < start + size)
    return [first, *[i for i in by_rarity if i != first]][:count]


def notice_index(references: tuple[Notice, ...], notices: tuple[Notice, ...], idf: dict[str, float]) -> dict[str, list[dict]]:
    """Every notice under its rarest word, in the form of ``INDEX``."""
    index: dict[str, list[dict]] = {}
    for k, notice in enumerate(references + notices):
        first, *others = lookup_positions(notice, idf)
        index.setdefault(notice.words[first], []).append({
            "label": notice.label, "is_reference": k < len(references), "position": first,
            "others": [{"word": notice.words[p], "position": p} for p in others],
            "words": notice.words, "key": notice.key.split(), "key_start": notice.key_start,
        })
    return index


def _stands(notice: Column, start: Column, words: Column) -> Column:
    """Whether the notice's other rare words agree on ``start`` and its key phrase stands there."""
    agree = F.forall(notice["others"], lambda o: F.coalesce(F.get(words, start + o["position"]) == o["word"], F.lit(False)))
    at = start + notice["key_start"]
    return agree & (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(notice["key"])) == notice["key"])


def _share(notice: Column, start: Column, words: Column) -> Column:
    """The share of the notice's words that stand at their places from ``start``."""
    same = F.filter(F.transform(notice["words"], lambda w, k: F.get(words, start + k) == w), lambda is_same: is_same)
    return F.size(same) / F.size(notice["words"])


def _places(index: Column, hits: Column, words: Column) -> Column:
    """Every place of a notice: its start (word positions from 0), label, share of words, and whether it is a reference."""

    def of_hit(hit: Column) -> Column:
        standing = F.filter(index[hit["word"]], lambda n: _stands(n, hit["at"] - n["position"], words))
        return F.transform(standing, lambda n: F.struct(
            (hit["at"] - n["position"]).alias("start"), n["label"].alias("label"), n["is_reference"].alias("is_reference"),
            _share(n, hit["at"] - n["position"], words).alias("share"),
        ))

    return F.flatten(F.transform(hits, of_hit))


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")


def scan_licenses(
    docs: DataFrame, references: tuple[Notice, ...] = REFERENCES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` per row of ``docs``.

    ``n_base`` counts the places where one of ``references`` stands, ``first_word`` and ``last_word``
    are the first and last such place (word positions from 0; null without one), ``labels`` adds the
    longer ``notices`` found, and ``score`` is the best match's share of words (1 for a reference, 0
    without any). A null or empty text has no words and no labels. Repeated rows each get a row, ids
    may be null, other columns are ignored, an empty table gives an empty result.
    """
    vocabulary = sorted({w for n in references + notices for w in n.words})
    seen = document_frequency(docs, vocabulary)
    most = max(seen.values(), default=0) + 1
    listed = notice_index(references, notices, {w: log(most / (seen.get(w, 0) + 1)) for w in vocabulary})
    index = F.from_json(F.lit(json.dumps(listed)), INDEX)

    rows = docs.select("doc_id", _words("text").alias("words"))
    at = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.filter(at, lambda h: h["word"].isin(list(listed)))
    has_listed = F.arrays_overlap("words", F.array(*[F.lit(w) for w in listed]))
    places = F.when(has_listed, _places(index, hits, F.col("words")))
    none = F.from_json(F.lit("[]"), "array<struct<start: int, label: string, is_reference: boolean, share: double>>")
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(places, none).alias("places"))
    rows = rows.withColumn("base", F.filter("places", lambda p: p["is_reference"]))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        _labels(F.col("base")).alias("base_labels"),
        _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )
