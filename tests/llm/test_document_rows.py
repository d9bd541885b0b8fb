"""What the jobs over a folder of tables return for each document, against direct evaluations of one text at a time."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from spanfold.llm import decontamination, passage_dedup, quality_rules, sharding

WINDOW = 10


@pytest.fixture(scope="module")
def tables(unique_docs, odd_rows, tmp_path_factory):
    """A folder of tables, with the texts by document."""
    folder = str(tmp_path_factory.mktemp("tables"))
    unique_docs.write.parquet(f"{folder}/documents.parquet")
    spark = unique_docs.sparkSession
    items = [("b", odd_rows[6][1]), ("a", "ONE, two"), ("é", "cat the"), ("c", None), ("d", "never anywhere")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(4, 40)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, {r["doc_id"]: r["text"] for r in unique_docs.collect()}, items


def by_document(found):
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == found.count()
    return rows


def test_shards_are_equal_and_gapless(spark, tables):
    folder, texts, _ = tables
    rows = by_document(sharding.document_shards(spark, folder))
    assert rows.keys() == texts.keys()
    slots = defaultdict(list)
    for i, row in rows.items():
        text = (texts[i] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        slots[row["shard"]].append(row["slot"])
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_match_the_mixture(spark):
    rows = spark.range(4000).selectExpr("id", "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'b' END AS source")
    placed = sharding.interleaved_shards(rows, rows["id"], rows["source"], 20).join(
        rows.withColumnRenamed("id", "key"), "key").groupBy("shard", "source").count().collect()
    share = {"hot": 140, "b": 40, None: 20}
    assert len(placed) == 60 and all(abs(r["count"] - share[r["source"]]) <= 2 for r in placed)


def test_base_counts_of_quality_rules(spark, tables):
    folder, texts, _ = tables
    rows = by_document(quality_rules.kept_documents(spark, folder))
    assert rows.keys() == texts.keys()
    for i, row in rows.items():
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({p for k, w in enumerate(windows) if times[w] > 1 for p in range(k, k + 3)})
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_passages_removed_from_documents(spark, tables):
    folder, texts, _ = tables
    rows = by_document(passage_dedup.documents_without_passages(spark, folder))
    assert rows.keys() == texts.keys()
    seen = set()
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        windows = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {p for k, w in enumerate(windows) if w in seen for p in range(k, k + 50)}
        seen.update(windows)
        kept = bytes(c for p, c in enumerate(text) if p not in gone)
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"], rows[i]["kept_sha256"]) == (
            len(text), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest())


def test_benchmark_items_of_documents(spark, tables):
    folder, texts, items = tables

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
            windows[tuple(words[k:k + WINDOW])].add(item)
    lengths = {len(w) for w in windows}
    for i, row in by_document(decontamination.contaminated_documents(spark, folder)).items():
        words, hit, named = split(texts[i]), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= windows[tuple(words[k:k + n])]
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == (
            len(words), len(hit), len(named), digest, bool(hit))
