"""Operators that judge, place or pack single documents."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanfold.llm import (
    decontamination,
    language_mixture,
    license_scan,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    statistics,
)
from spanfold.llm.texts import alnum_words


@pytest.fixture(scope="module")
def benchmark(spark, odd_rows):
    passage = odd_rows[6][1]
    return spark.createDataFrame([("a", passage), ("b", "one two"), ("c", None), (None, "cat the cat"), ("a", passage)],
                                 "item_id string, text string")


@pytest.mark.parametrize("block_bytes", [2_000_000, 40])
def test_benchmark_hits_match_every_window(odd_docs, benchmark, block_bytes):
    items = [(r[0], alnum_words((r[1] or "").encode())) for r in benchmark.collect()]
    found = decontamination.benchmark_hits(odd_docs, benchmark, F.struct("doc_id", "text"), F.col("text"),
                                           block_bytes=block_bytes).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        words = alnum_words((row["key"]["text"] or "").encode())
        hit, names = set(), set()
        for name, item in items:
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            at = [i for i in range(len(words) - size + 1) if size and tuple(words[i:i + size]) in windows]
            hit.update(p for i in at for p in range(i, i + size))
            names.update([name] if at and name else [])
        assert {p for a, b in row["spans"] for p in range(a, b)} == hit
        assert (row["items"], row["n_words"]) == (sorted(names), len(words))


def test_license_places(odd_docs, no_docs):
    notices = license_scan.PHRASES + license_scan.NOTICES
    found = {r["key"]: r for r in license_scan.license_places(
        odd_docs, F.col("doc_id"), F.col("text"), license_scan.PHRASES, license_scan.NOTICES).collect()}
    assert [(notices[p["notice"]].label, p["word"]) for p in found[15]["places"]] == [
        ("cc-by", 3), ("gpl", 7), ("reserved", 0)]
    assert found[0]["n_words"] == 0 and found[0]["places"] == []
    assert license_scan.license_places(no_docs, F.col("doc_id"), F.col("text"), (), license_scan.NOTICES).count() == 0


def test_changed_notices_are_told_from_chance_phrases(spark):
    wording = {n.label: n.wording for n in reversed(license_scan.NOTICES)}
    texts = {
        "mit": "x " * 40 + wording["mit"].replace("this software", "this excellent little software").replace("merge, ", ""),
        "apache-2.0": "\n".join(f"# {line}" for line in wording["apache-2.0"].replace("this file", "it").split(" ")),
        "gpl,lgpl": wording["lgpl"].replace("version 3", "version 2.1"),
        "": "Then permission is hereby granted, free of charge, for the children to enter the garden after noon.",
        "reserved": "Redistribution and use in source and binary forms was discussed. All rights reserved."}
    rows = spark.createDataFrame([(k, v) for k, v in texts.items()], "label string, text string")
    notices = license_scan.PHRASES + license_scan.NOTICES
    found = license_scan.license_places(rows, F.col("label"), F.col("text"), license_scan.PHRASES, license_scan.NOTICES)
    for row in found.collect():
        assert ",".join(sorted({notices[p["notice"]].label for p in row["places"]})) == row["key"]
        assert all(0 < p["match"] <= 1 for p in row["places"])


def test_phrases_stand_wherever_their_words_do(spark):
    rng = random.Random(4)
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in license_scan.license_places(rows, F.col("text"), F.col("text"), license_scan.PHRASES, ()).collect():
        split = row["key"].split()
        expected = {(k, i) for k, n in enumerate(license_scan.PHRASES) for i in range(len(split))
                    if split[i:i + len(n.phrase.split())] == n.phrase.split()}
        assert sorted((p["notice"], p["word"]) for p in row["places"]) == sorted(expected)


def test_counts_of_one_text():
    got = dict(zip(statistics.COUNTS, statistics.text_counts("a b c a b c\né #\na b c a b c\n\n".encode()), strict=True))
    assert got["n_words"] == 14 and got["word_chars"] == 14 and got["n_symbols"] == 1
    assert got["n_dup_lines"] == 1 and got["n_repeat_words"] == 12


def test_rules_and_scores_tell_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(2)
    # Made-up good and poor texts: the poor ones carry symbols after each word.
    rows = [(i, " ".join(f"w{rng.randrange(900)}" + ("##" if i % 3 == 0 else "") for _ in range(80)), int(i % 3 != 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = docs.where("doc_id < 400")
    good = {r["id"]: r["good"] for r in quality_rules.judge(docs, known).collect()}
    score = {r["id"]: r["score"] for r in quality_classifier.score_quality(docs, known).collect()}
    for i, _, label in rows[400:]:
        assert good[i] == bool(label)
        assert (score[i] > 0.5) == bool(label)
    for run in (quality_rules.judge, quality_classifier.score_quality):
        assert run(odd_docs, known).count() == odd_docs.count()
        assert run(no_docs, known.limit(0)).count() == 0


def test_languages_and_mixtures(spark, odd_docs, no_docs):
    rng = random.Random(3)
    spoken = {"en": "the of and thing with have".split(), "de": "der und nicht zug schön mit".split()}
    rows = [(lang, " ".join(rng.choices(w, k=60))) for lang, w in spoken.items() for _ in range(40)]
    model = language_mixture.fit(spark.createDataFrame(rows, "lang string, text string"))
    texts = ["the thing of with", "nicht schön und der zug", " ".join(spoken["en"] * 9 + spoken["de"] * 3), "12 !", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = language_mixture.language_shares(asked, model, F.col("n"), F.col("text")).orderBy("key").collect()
    assert [r["lang"] for r in found] == ["en", "de", "en", "und", "und"]
    assert found[2]["shares"]["de"] == pytest.approx(0.25, abs=0.05) and found[4]["score"] == 0
    assert language_mixture.fit(no_docs) is None
    assert language_mixture.language_shares(odd_docs, None, F.col("doc_id"), F.col("text")).count() == odd_docs.count()


def test_packing_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(odd_docs, F.col("text"), F.col("text"), path, length=64, with_ids=True)
    placed = packing.pack(pieces, length=64, group_sequences=100).toPandas()
    for _, held in placed.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *np.cumsum(held["length"])[:-1]] and held["length"].sum() <= 64
    tokenizer = Tokenizer.from_file(path)
    for text, held in placed.sort_values(["start", "sequence_id"]).groupby("key", dropna=True):
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        copies = int((held["piece"] == 0).sum())
        assert np.concatenate(held["ids"].tolist()[::copies]).tolist() == want
    assert packing.pack_documents(no_docs).count() == 0


def test_shards_hold_equal_mixtures(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    docs = spark.range(1000).withColumn("source", F.when(F.col("id") % 3 == 0, "big").otherwise((F.col("id") % 7).cast("string")))
    placed = sharding.interleaved_shards(docs, F.col("id"), F.col("source"), 8).join(docs, F.col("key") == F.col("id"))
    for _, held in placed.toPandas().groupby("shard"):
        assert sorted(held["slot"]) == list(range(125))
        assert abs((held["source"] == "big").sum() - 334 / 8) <= 2
    odd = sharding.interleaved_shards(odd_docs, F.col("doc_id"), F.col("source"), 3).groupBy("shard").count().collect()
    assert max(r["count"] for r in odd) - min(r["count"] for r in odd) <= 1
    assert sharding.interleaved_shards(no_docs, F.col("doc_id"), F.col("source"), 3).count() == 0


def test_pipeline_takes_odd_and_empty_tables(spark, odd_docs, no_docs, benchmark, tmp_path):
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, docs, str(tmp_path)).checkpoint()
            assert stage is corpus_pipeline.STAGES[-1][1] or left.columns == docs.columns, json.dumps(left.columns)
            docs = left
