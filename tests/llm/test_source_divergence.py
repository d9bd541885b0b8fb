"""Divergence of sources against whole numbers worked out term by term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from spanfold.llm import source_divergence as sd

UNIT = 10**9


def direct(rows, top=200):
    times, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        times[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    out = set()
    for lang, seen in texts.items():
        kept = sorted(w for w, n in seen.items() if n >= 3)
        groups = {s: c for (x, s), c in times.items() if x == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + UNIT * (count[w] + 1) // (total + len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            parts = {"pair": {o: sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept) for o in groups if o != s},
                     "term": {w: (p[s][w] - q[w]) ** 2 // q[w] for w in kept if groups[s][w] and p[s][w] > q[w]}}
            for part, values in parts.items():
                order = sorted(values, key=lambda i: (-values[i], i.encode()))
                out |= {(lang, s, part, i, values[i], r) for r, i in enumerate(order, 1) if part == "pair" or r <= top}
    return out


def made_up_rows():
    rng = random.Random(11)
    vocabulary = [f"{c}{d}" for c in "abcdéß" for d in "xyzŽuvÀ"] + ["The", "the", "ÀÉ"]
    rows = []
    for s in range(11):
        mine = rng.sample(vocabulary, 12)
        for _ in range(9):
            rows.append((rng.choice(["en", "de"]), f"s{s}", " ".join(rng.choices(mine, k=rng.randrange(1, 60)))))
    return [*rows, *rows[:5], (None, None, "xx"), ("fr", "a", None), ("fr", "b", "1 2 3"), ("fr", None, ""), ("en", "new", ""),
            ("en", "s1", "long Words " * 30_000)]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CELLS": 7, "NODES": 9, "HELD_TERMS": 20}])
def test_divergence_matches_a_sum_over_all_terms(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(sd, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, g int, term string")
    for top in (200, 3):
        found = [tuple(r) for r in sd.source_divergence(docs.repartition(4), top_terms=top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == direct(rows, top)


def test_no_documents_have_no_sources(no_docs):
    assert sd.source_divergence(no_docs).collect() == []
