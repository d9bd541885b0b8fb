"""Group the spelling variants of a corpus's words: each word with the much more frequent one it is near.

Two words are near if one inserted, deleted or replaced character makes them equal. They are found by an
asymmetric join on chunks. The shorter word of a pair is cut into two disjoint chunks, of which an edit leaves
one whole. The longer word gives its grams at every place where such a chunk can then stand: the same place,
or one further. Words often share an ending, so what is left of both words is cut once more in the same way, and
a pair meets only if it agrees on a chunk of either cut. Each pair that meets is verified.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanfold.llm.texts import LOWER_CASE, checkpointed, text_groups
from spanfold.session import ship_package

#: A word: Latin letters, with those of the Latin-1 block.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, text: Column, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that are long and frequent enough."""
    def count(batches):
        runs, times = re.compile(LETTERS), Counter()

        def handed_on():
            kept = [(w, n) for w, n in times.items() if len(w) >= min_length]
            times.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for texts in text_groups(batch.column(0).to_pylist()):
                for text in texts:
                    times.update(runs.findall(text.translate(LOWER_CASE).decode()) if text else ())
                if len(times) > HELD_WORDS:
                    yield handed_on()
        yield handed_on()

    ship_package(docs.sparkSession)
    found = docs.select(text.cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _chunk_keys(word: Column, length: Column, shift: int) -> Column:
    """What a word of ``length + shift`` characters has in common with each near word of ``length``, one key per case.

    With a shift of 0 and the word's own length these are the word's own chunks.
    """
    half = F.floor(length / 2)
    keys = []
    for kept, start, size in (("head", half, length - half), ("tail", F.lit(0), half)):  # the rest holds the edit
        chunk = F.substring(word, F.lit(1), half) if kept == "head" else F.substring(word, half + shift + 1, length)
        cut = F.floor(size / 2)
        first = F.substring(word, start + 1, cut)
        second = F.substring(word, start + cut + shift + 1, size - cut)
        keys += [F.concat_ws(" ", F.lit(f"{kept} 1"), length, chunk, first),
                 F.concat_ws(" ", F.lit(f"{kept} 2"), length, chunk, second)]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair (a, b) of near words once, with their counts ``a_n`` and ``b_n``; words have ``word`` and ``n``."""
    length = F.char_length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"),
                          F.explode(_chunk_keys(F.col("word"), length, 0)).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(
        _chunk_keys(F.col("word"), length, 0), _chunk_keys(F.col("word"), length - 1, 1))).alias("key"))
    order = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "key").where(order & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms end, for every row (word, form). Each round doubles the steps taken."""
    held = forms.select("word", F.col("form").alias("root"))
    while True:
        held = checkpointed(held)
        onward = held.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if held.join(onward, "root", "left_semi").isEmpty():
            return held
        held = held.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """One row for each word of docs with ``min_length`` characters and ``min_count`` occurrences or more.

    ``form`` is the word's most frequent near word (the first in character order if several are) if it occurs at
    least ``ratio`` times as often, else null; ``form_n`` is its count and ``n_near`` that of all near words.
    ``root`` follows the forms from word to word to the last, and is the word itself if it has none. A-Z counts as
    a-z. Null and empty texts have no words; repeated rows count each time.
    """
    words = checkpointed(word_counts(docs, docs[text_col], min_length, min_count))
    pairs = checkpointed(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")
                        ).unionAll(pairs.select("b", F.struct(-F.col("a_n"), F.col("a"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    known = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.word")).alias("form"),
        F.when(has_form, -F.col("best.n")).alias("form_n")))
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
