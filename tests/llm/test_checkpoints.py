"""Intermediate results that are stored on the way."""

from pyspark.sql import functions as F

from spanfold.llm.texts import SHUFFLE_CLEANUP, checkpointed


def shuffle_files(spark) -> set[str]:
    found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {n for n in (found.apply(i).getName() for i in range(found.size())) if n.startswith("shuffle_")}


def test_checkpoint_leaves_no_shuffle_files(spark):
    held, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().repartition(3, "count")
    stored = checkpointed(counts)
    assert shuffle_files(spark) <= held
    assert {(r["k"], r["count"]) for r in stored.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert counts.count() == 7
