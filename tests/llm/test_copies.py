"""Passage dedup, line dedup and the Jaccard join against direct evaluations of their rules."""

import pytest
from pyspark.sql import functions as F

from spanfold.llm import jaccard_join, line_dedup, passage_dedup


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def components(texts, k, percent):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = set(zip(*(w[j:] for j in range(k)))) if len(w) >= k else ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"part_size": 60, "block": 2}])
@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_components_match_all_pairs(unique_docs, k, percent, limits):
    found = jaccard_join.similar_documents(unique_docs, words=k, percent=percent, **limits).collect()
    assert {r["id"]: (r["size"], r["component"]) for r in found} == components(texts_of(unique_docs), k, percent)


@pytest.mark.parametrize(("k", "percent", "n_words", "kept"), [(5, 80, 18, 17), (3, 90, 11, 11), (3, 90, 17, 17)])
def test_many_short_variants_match_all_pairs(spark, k, percent, n_words, kept):
    text = [f"w{i}" for i in range(n_words)]
    texts = {0: " ".join(text)} | {i: " ".join([*text[:kept], f"end{i}"]) for i in range(1, 620)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = jaccard_join.similar_documents(docs, words=k, percent=percent).collect()
    want = components(texts, k, percent)
    assert {r["id"]: (r["size"], r["component"]) for r in found} == want
    assert {c for _, c in want.values()} == {0}


def test_parts_hold_copies_within_their_limit(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(44)) for i in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").crossJoin(spark.range(0, 50, 1, 50))
    dealt = jaccard_join.dealt_shingles(docs, docs["text"], 5, 5000, 5000 * 40, 10_000)
    held = dealt.groupBy("part").agg(F.sum(F.octet_length("c2") / 8).alias("n")).collect()
    assert max(r["n"] for r in held) <= 10_000


def passages(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        b = (text or "").encode()
        windows = [b[k:k + 50] for k in range(len(b) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen.update(windows)
        out[i] = bytes(c for p, c in enumerate(b) if p not in gone)
    return out


@pytest.mark.parametrize("part_rows", [1_000_000, 500])
def test_passages_match_every_window(unique_docs, monkeypatch, part_rows):
    monkeypatch.setattr(passage_dedup, "PART_ROWS", part_rows)
    found = passage_dedup.without_passages(unique_docs).collect()
    assert {r["id"]: bytes(r["kept"]) for r in found} == passages(texts_of(unique_docs))


def without_repeated_runs(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for k in range(len(filled)):
            for n in range(1, min(7, len(filled) - k + 1)):
                name = tuple(lines[j] for j in filled[k:k + n])
                if n >= 4 or sum(len(x.encode()) for x in name) >= 20:
                    if name in seen:
                        gone |= set(range(filled[k], filled[k + n - 1] + 1))
                    seen.add(name)
        out[i] = text if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    return out


def test_lines_match_direct_rule(unique_docs):
    found = line_dedup.without_repeats(unique_docs).select("row.doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in found} == without_repeated_runs(texts_of(unique_docs))


def test_short_runs_are_repeats_by_their_bytes(spark):
    line, two, three = "a line of 53 bytes " + "x" * 34, "eleven byte\nten bytes.", "seven b\n\nseven c\nseven d"
    texts = {1: f"one\n{line}\nLes.", 2: f"{line}\ntwo\nLes.", 3: f"{two}\nthree", 4: f"four\n{two}", 5: f"{three}\nfive",
             6: f"six\n{three}", 7: f"{line}\nLes.\nseven", 8: "ten bytes.\neight"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).select("row.doc_id", "text").collect()}
    assert found == without_repeated_runs(texts)
    assert found == texts | {2: "two\nLes.", 4: "four", 6: "six", 7: "seven"}


def test_odd_and_empty_tables(odd_docs, no_docs):
    n = odd_docs.count()
    for run in (jaccard_join.similar_documents, passage_dedup.without_passages, line_dedup.without_repeats):
        assert run(odd_docs).count() == n
        assert run(no_docs).count() == 0
    lone = jaccard_join.similar_documents(odd_docs).where("size = 0")
    assert lone.where(~F.col("component").eqNullSafe(F.col("id"))).isEmpty()
