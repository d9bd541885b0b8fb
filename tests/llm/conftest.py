"""Made-up documents that every corpus operator must take: nulls, blanks, copies, long texts, odd columns."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size int, id string"


def words(rng, n, vocabulary=None):
    return " ".join(rng.choice(vocabulary) if vocabulary else f"w{rng.randrange(10**6)}x" for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    rng = random.Random(5)
    passage, long = words(rng, 60), words(rng, 30_000, ["aa", "bb.", "Cc,", "é!", "\n"])
    near = words(rng, 200).split(" ")
    texts = [None, "", " \n\t", "...!!", "one", "one two", passage, passage, long, long,
             "\n".join(["short"] * 9), " ".join(near), " ".join(near[:-1]), f"{words(rng, 20)}\n{passage}\n{words(rng, 9)}",
             "ΑΣ ß 'tis <|endoftext|> x", "All rights reserved. CC BY 4.0, General Public License"]
    texts += [words(rng, rng.randrange(1, 90), ["the", "of", "cat", "dog.", "Cat"]) for _ in range(60)]
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b"][min(i % 4, 2)], 0, "s", 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[0], (None, passage, None, None, None, None, None, None), (3, passage, "en", "a", 1, "", 2, "")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def unique_docs(odd_docs):
    """The rows with an id, one of each."""
    return odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
