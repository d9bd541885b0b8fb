"""The pipeline's near-copy stage on rows with repeated and missing ids."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("broadcast", [2_000_000, 0])
def test_one_row_of_each_group_is_kept(spark, monkeypatch, broadcast):
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_IDS", broadcast)
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one), (1, one), (2, f"{one} more"), (2, two), (3, f"{two} more"), (None, one), (None, three),
            (None, three), (None, f"{three} more"), (1, four), (5, None), (6, None)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, _key string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in found.collect()]
    named, unnamed = [r for r in kept if r[0] is not None], [r[1] for r in kept if r[0] is None]
    assert sorted(named, key=str) == sorted([(1, one), (1, four), (2, two), (5, None), (6, None)], key=str)
    assert len(unnamed) == 1
    assert unnamed[0] in (three, f"{three} more")
