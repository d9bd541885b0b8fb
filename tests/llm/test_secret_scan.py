"""Secret scan: the tagging model against all paths and held-out lines, the patterns against plain searches.

All credentials here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from spanfold.llm import secret_scan as ss
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    vocabulary = ["house", "river", "tree", "über", "green", "walk", "Paris", "seven", "stone", "light"]
    rows = [(i, words(rng, 80, vocabulary), "x") for i in range(400)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, secrets string").repartition(4)


@pytest.fixture(scope="module")
def model(docs):
    return ss.fit(docs, docs["text"])


def test_viterbi_finds_the_best_of_all_paths(model):
    rng = random.Random(5)
    for _ in range(40):
        line, _ = ss.made_up_line(rng, ["bee", "door"])
        for chain in ss.chains(line):
            if not 0 < len(chain.places) < 7:
                continue
            scores = model.scores(chain)

            def total(path, scores=scores):
                before = (ss.OUTSIDE, *path)
                return sum(scores[i][t] + model.steps[before[i], t] for i, t in enumerate(path))
            best = max(itertools.product(range(3), repeat=len(scores)), key=total)
            assert total(model.tags(chain)) == pytest.approx(total(best))
            assert not any(a == ss.OUTSIDE and b == ss.INSIDE for a, b in itertools.pairwise((ss.OUTSIDE, *best)))


def test_expected_tags_match_all_paths():
    rng = np.random.default_rng(2)
    scores, steps, length = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3)), np.array([4, 3, 1])
    likely, moves = ss._expected(scores, steps, length)
    want, want_moves = np.zeros_like(scores), np.zeros((3, 3))
    for n, size in enumerate(length):
        paths = list(itertools.product(range(3), repeat=size))
        weight = np.exp([sum(scores[n, i, t] + steps[(0, *p)[i], t] for i, t in enumerate(p)) for p in paths])
        for path, share in zip(paths, weight / weight.sum(), strict=True):
            for i, t in enumerate(path):
                want[n, i, t] += share
                want_moves[(0, *path)[i], t] += share
    assert np.allclose(likely * (np.arange(4) < length[:, None])[:, :, None], want)
    assert np.allclose(moves, want_moves)


def test_model_tells_new_credentials_from_harmless_numbers(model):
    rng, right = random.Random(99), []
    for _ in range(600):
        line, secrets = ss.made_up_line(rng, ["garden", "Monday", "bridge", "quite", "blue"])
        right.append(model.secrets(line) == secrets)
    assert sum(right) / len(right) > 0.93


def test_known_forms_and_odd_rows(spark, model):
    texts = [None, "", "é password: abc123", "TOKEN = 'abcde' secret=token:abcdefgh", "AKIA" + "Q7" * 8 + " " + "0a" * 12,
             "api_key=" + "a1" * 12, "ſecret = abcdefgh", "x" * 300_000 + " passwd" + " " * 1000 + "=zzzzzz", "0f" * 100_000]
    rows = [(i, t, "s", 1) for i, t in enumerate(texts)]
    odd = spark.createDataFrame([*rows, rows[2], (None, texts[2], None, None)], "doc_id bigint, text string, start string, end int")
    found = ss.find_secrets(odd, model, odd["doc_id"], odd["text"]).collect()
    assert len(found) == len(rows) + 2
    kinds = (("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24))
    for row in found:
        text = (texts[row["key"]] if row["key"] is not None else texts[2]) or ""
        want = [(m.start(), i, m.end()) for i, (_, p, n) in enumerate(kinds) for m in re.finditer(p, text, re.ASCII) if len(m[1]) >= n]
        known = [(s["start"], s["end"], s["kind"]) for s in row["secrets"] if s["kind"] != ss.TAGGED]
        assert known == [(a, b, kinds[i][0]) for a, i, b in sorted(want)]
        assert all(not (s["start"] < b and a < s["end"]) for s in row["secrets"] if s["kind"] == ss.TAGGED for a, b, _ in known)


def test_query_lists_spans_and_their_digest(spark, tmp_path):
    rows = [(1, "é password: abc123"), (2, None), (3, "token=" + "a1" * 12)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r.asDict() for r in ss.document_secrets(spark, str(tmp_path)).collect()}
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"]) == (1, 0, 0)
    for i, spans in ((1, "assign:2:18"), (2, ""), (3, "assign:0:30,hex:6:30")):
        assert found[i]["spans"] == spans
        assert found[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_no_documents_have_no_secrets(no_docs):
    model = ss.fit(no_docs, no_docs["text"])
    assert ss.find_secrets(no_docs, model, no_docs["doc_id"], no_docs["text"]).collect() == []
