"""Find licence notices in documents through a positional index of rare licence words.

A small index maps the rarest words of each notice, judged by their document frequency over the
whole corpus, to the notice and the word's place in it. The indexed words that a document holds are
intersected by relative position: at least half of a notice's must stand where it has them, give or
take a few words, so a notice with changed words is still found and a chance phrase is not. It
counts only where its key phrase stands word for word.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import alnum_words, documents, map_texts


class Notice(NamedTuple):
    """A licence notice: its label, its usual wording, and the phrase in it that must be there."""

    label: str
    wording: str
    phrase: str


#: Phrases that name a licence by themselves, whatever stands around them.
PHRASES = (
    Notice("cc-by", "licensed under cc by", "cc by"),
    Notice("gpl", "licensed under the gnu general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
)
_FREE_SOFTWARE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published "
    "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program "
    "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
#: Standard notices of further licences, and the sentences that usually name them.
NOTICES = (
    Notice("agpl", _FREE_SOFTWARE.format("Affero General Public License"), "affero general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
           "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
           "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
           "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
           "apache license version 2"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
           "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
           "materials provided with the distribution.", "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
           "permission to use copy modify and or distribute"),
    Notice("lgpl", _FREE_SOFTWARE.format("Lesser General Public License"), "lesser general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
           "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
           "the Software.", "permission is hereby granted free of charge"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
           "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
           "mozilla public license"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
           "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
           "binary, for any purpose, commercial or non-commercial, and by any means.", "free and unencumbered software"),
)
#: Rare words of each notice that go into the index, besides the rarest word of its phrase.
RARE_WORDS = 8
#: So many words may have been put in or left out between a notice's phrase and another of its words.
SHIFT = 5

_FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(T.StructType([
    T.StructField("notice", T.IntegerType()), T.StructField("word", T.LongType()),
    T.StructField("match", T.DoubleType())])))]


def word_rarity(docs: DataFrame, text: Column, notices: tuple[Notice, ...]) -> dict[bytes, float]:
    """Inverse document frequency of each word of the notices, over all docs."""
    vocabulary = frozenset(w for n in notices for w in alnum_words(n.wording.encode()))

    def open_task():
        return lambda texts: [[sorted(vocabulary.intersection(alnum_words(t))) for t in texts]]

    words = map_texts(docs, F.lit(0), text, [T.StructField("words", T.ArrayType(T.BinaryType()))], open_task)
    found = words.select(F.explode_outer("words").alias("word")).groupBy("word").count().collect()
    n = docs.count()
    seen = {bytes(r["word"]): r["count"] for r in found if r["word"] is not None}
    return {w: math.log((n + 1) / (seen.get(w, 0) + 1)) + 1 for w in vocabulary}


class NoticeIndex:
    """Postings of rare words: word -> (notice number, place in its wording).

    The first ``alone`` notices need no more than their phrase.
    """

    def __init__(self, notices: tuple[Notice, ...], rarity: dict[bytes, float], alone: int):
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.alone, self.phrases, self.rare = alone, [], []
        for k, notice in enumerate(notices):
            wording, phrase = alnum_words(notice.wording.encode()), alnum_words(notice.phrase.encode())
            at = next(i for i in range(len(wording)) if wording[i:i + len(phrase)] == phrase)
            by_rarity = sorted(range(len(wording)), key=lambda i, w=wording: (-rarity[w[i]], i))
            key = next(i for i in by_rarity if at <= i < at + len(phrase))
            self.phrases.append((key, at, phrase))
            self.rare.append({i: rarity[wording[i]] for i in {key, *by_rarity[:RARE_WORDS]}})
            for i in self.rare[k]:
                self.postings[wording[i]].append((k, i))

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(notice, first word of its phrase, share of its indexed words found in place, by rarity)."""
        if self.postings.keys().isdisjoint(words):
            return []
        held: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            for posting in self.postings.get(word, ()):
                held[posting].append(i)

        def stands(k: int, place: int, expected: int) -> bool:
            found = held.get((k, place), [])
            nearest = bisect_left(found, expected - SHIFT)
            return nearest < len(found) and found[nearest] <= expected + SHIFT

        out = []
        for k, ((key, at, phrase), rare) in enumerate(zip(self.phrases, self.rare, strict=True)):
            for i in held.get((k, key), ()):
                agreeing = [weight for place, weight in rare.items() if stands(k, place, i - key + place)]
                first = i - key + at
                if (k < self.alone or 2 * len(agreeing) >= len(rare)) and first >= 0 and (
                        words[first:first + len(phrase)] == phrase):
                    out.append((k, first, sum(agreeing) / sum(rare.values())))
        return out


def license_places(docs: DataFrame, key: Column, text: Column, phrases: tuple[Notice, ...],
                   notices: tuple[Notice, ...]) -> DataFrame:
    """For each row of docs: ``key``, its word count and every place of every notice, numbered with the phrases first.

    The wording of ``phrases`` only adds to how well they match; ``notices`` are found by their wording too.

    Null and empty texts have no words and no places. Repeated rows each get their own result.
    """
    rarity = word_rarity(docs, text, phrases + notices)

    def open_task():
        index = NoticeIndex(phrases + notices, rarity, alone=len(phrases))

        def work(texts):
            split = [alnum_words(t) for t in texts]
            return [len(w) for w in split], [
                [{"notice": k, "word": i, "match": m} for k, i, m in index.places(w)] for w in split]
        return work

    return map_texts(docs, key, text, _FIELDS, open_task)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences each document names, and where its licence phrases stand."""
    docs = documents(spark, tables_dir)
    places = license_places(docs, docs["doc_id"], docs["text"], PHRASES, NOTICES)
    named = F.array(*(F.lit(n.label) for n in PHRASES + NOTICES))
    base = F.filter("places", lambda p: p["notice"] < len(PHRASES))

    def labels(found: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda p: named[p["notice"]]))))

    starts = F.transform(base, lambda p: p["word"])
    return places.select(
        F.col("key").alias("doc_id"), "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["match"])), F.lit(0.0)).alias("score"))
