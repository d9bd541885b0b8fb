"""Prepare documents for training: keep those in a known language, remove repeats and benchmark text, pack.

Each stage takes a session, the documents its predecessor kept and the folder of tables, and returns the
documents it keeps; the last one returns where each of their pieces stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.llm import decontamination, jaccard_join, language_mixture, line_dedup, packing
from spanfold.llm.texts import checkpointed, documents
from spanfold.session import work_dir

#: A document is kept if its main language has at least this share of it.
MIN_LANGUAGE_SHARE = 0.25
#: Keys of copies that are sent to every task, some tens of MB; with more, documents are shuffled by key.
BROADCAST_IDS = 2_000_000


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters, of which one known language makes up a quarter or more."""
    model = language_mixture.fit(docs)
    row = F.struct(*(docs[c] for c in docs.columns))
    found = language_mixture.language_shares(docs, model, row, docs["text"])
    unknown = F.col("lang") == language_mixture.UNKNOWN
    kept = found.where(~unknown & (F.col("score") >= MIN_LANGUAGE_SHARE)) if model else found
    return kept.select("key.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines and passages that stand earlier; those of which nothing is left are dropped."""
    found = line_dedup.without_repeats(docs)
    left = (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    text = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.where(left).select(*(
        F.when(F.size("removed") > 0, text[c]).otherwise(F.col("row")[c]).alias(c) if c in text else F.col("row")[c].alias(c)
        for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, the one with the smallest id, of each group of near copies. Null ids come last.

    Rows are told apart by id and text, as an id may be missing or have several texts. Rows equal in both
    are one document, of which one row is kept; only these are shuffled with their texts.
    """
    def row_key(rows: DataFrame) -> Column:
        return F.struct(rows["doc_id"].isNull().alias("unnamed"), rows["doc_id"].alias("doc_id"),
                        F.xxhash64(rows["text"]).alias("version"))

    found = jaccard_join.similar_documents(docs.select(row_key(docs).alias("key"), "text"), "key")
    marked = checkpointed(found.groupBy("id", "component").count().where("id != component OR count > 1").select(
        F.col("id").alias("_key"), (F.col("id") == F.col("component")).alias("_kept")))
    if marked.count() <= BROADCAST_IDS:
        marked = F.broadcast(marked)
    single = docs.join(marked, row_key(docs) == marked["_key"], "left_anti")
    repeated = docs.join(marked.where("_kept"), row_key(docs) == marked["_key"], "left_semi")
    return single.unionAll(repeated.dropDuplicates(["doc_id", "text"]))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", in_known_language),
    ("lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet before the next one reads it."""
    docs, folder = documents(spark, tables_dir), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
