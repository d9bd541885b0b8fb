"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

from spanfold.llm.spelling_variants import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def direct(texts, min_length=6, min_count=5, ratio=5):
    times = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in times.items() if len(w) >= min_length and n >= min_count}
    others = {w: sorted((x for x in words if near(w, x)), key=lambda x: (-words[x], x)) for w in words}
    form = {w: x[0] for w, x in others.items() if x and words[x[0]] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_texts():
    rng = random.Random(3)
    stems = ["separate", "éclairs", "accommodate", "rhythms", "Ångström", "aaaaaaa", "abcabcabc"]
    texts = []
    for stem in stems:
        texts += [f"{stem} {stem}, {stem}."] * 200
        for _ in range(40):
            word = list(stem)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(word))
                word[at:at + rng.randrange(2)] = rng.choice(["", "a", "é", "x"])
            texts += ["".join(word)] * rng.choice([1, 5, 7, 30, 200])
    return [*texts, None, "", "short 123 --", " ".join(["lengthy"] * 50_000)]


def test_variants_match_every_two_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    for limits in ({}, {"min_length": 2, "min_count": 2, "ratio": 2}):
        found = spelling_variants(docs, **limits)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == direct(texts, **limits)


def test_no_documents_have_no_words(no_docs):
    assert spelling_variants(no_docs).collect() == []
