"""Quality scores from a kernel model: random Fourier features, ridge regression, isotonic calibration.

Random Fourier features turn a Gaussian kernel over document statistics into plain dot products.
Every partition of the labelled rows sums its share of the normal equations; the sums, whose size
depends only on the number of features, are solved for the ridge weights. Scores are then calibrated
to label frequencies by isotonic regression on rows that the weights were not fitted on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.statistics import shares, with_counts
from spanfold.llm.texts import checkpointed, documents
from spanfold.session import ship_package

#: Labelled rows that the model is fitted on, at most about so many.
MAX_LABELLED = 100_000
#: Random features; the normal equations are a square of this side.
FEATURES = 256
#: Partitions that sum the normal equations.
FIT_PARTITIONS = 16


def fourier_features(x: np.ndarray, mean: np.ndarray, scale: np.ndarray, features: int, width: float,
                     seed: int) -> np.ndarray:
    """Features whose dot products approximate exp(-|x - y|^2 / (2 width^2)) over standardised rows, and a 1."""
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=(x.shape[1], features)) / width
    phase = rng.uniform(0, 2 * np.pi, features)
    z = np.clip((x - mean) / scale, -8, 8)
    return np.hstack([np.sqrt(2 / features) * np.cos(z @ weights + phase), np.ones((len(x), 1))])


def isotonic_steps(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points (score, frequency) of the best non-decreasing fit of label to raw, by pooling violators."""
    values, at = np.unique(raw, return_inverse=True)
    blocks: list[list[float]] = []  # mean, rows, first value, last value
    for mean, rows, value in zip(np.bincount(at, label) / np.bincount(at), np.bincount(at), values, strict=True):
        blocks.append([mean, rows, value, value])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, n, _, last = blocks.pop()
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + m * n) / (blocks[-1][1] + n), blocks[-1][1] + n,
                          blocks[-1][2], last]
    smoothed = np.maximum.accumulate([(b[0] * b[1] + 0.5) / (b[1] + 1) for b in blocks])  # small blocks never fall
    return np.array([v for b in blocks for v in (b[2], b[3])]), np.repeat(smoothed, 2)


def fit(rows: DataFrame, columns: list[str], features: int = FEATURES, width: float = 3.0, ridge: float = 1e-2,
        seed: int = 17) -> Callable[[np.ndarray], np.ndarray]:
    """A function from measures to scores in 0..1, learned from rows (columns, label 0 or 1, aside true or false).

    Rows set aside only calibrate. Without rows, or with one label only, the score is constant.
    """
    ship_package(rows.sparkSession)
    stats = rows.agg(F.avg("label"), F.count("*"), *(f(c) for c in columns for f in (F.avg, F.stddev_pop))).first()
    if not stats[1] or stats[0] in (0.0, 1.0):
        constant = 0.5 if not stats[1] else stats[0]
        return lambda x: np.full(len(x), constant)
    mean, scale = np.array(stats[2::2]), np.maximum(np.array(stats[3::2]), 1e-6)

    def lift(x):
        return fourier_features(x, mean, scale, features, width, seed)

    def sums(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x, y = (np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])
                    for names in (columns, ["label"]))
            phi = lift(x)
            total += phi.T @ np.hstack([phi, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = rows.where(~F.col("aside")).repartition(FIT_PARTITIONS).select(*columns, "label").mapInArrow(
        sums, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]).reshape(features + 1, features + 2) for r in parts)
    weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(features + 1), total[:, -1])
    aside = rows.where("aside").select(*columns, "label").toPandas()
    if aside.empty:
        return lambda x: np.clip(lift(x) @ weights, 0, 1)
    at, frequency = isotonic_steps(lift(aside[columns].to_numpy(dtype=float)) @ weights, aside["label"].to_numpy())

    def score(x: np.ndarray) -> np.ndarray:
        raw = lift(x) @ weights
        calibrated = np.interp(raw, at, frequency)
        return np.clip(calibrated + 1e-3 * (np.clip(raw, 0, 1) - calibrated), 0, 1)  # keeps the order within a step
    return score


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """For each row of docs: ``id`` and ``score``, how likely its label is 1, from its text alone.

    ``labels`` holds the rows to learn from; null labels are left out, and an id with several labels
    takes the highest. Null and empty texts are scored by their counts of 0. Repeated rows each get their own.
    """
    columns = list(shares())
    measures = checkpointed(with_counts(docs, docs[id_col], docs[text_col]).select(
        F.col("key").alias("id"), *(c.alias(k) for k, c in shares().items())))
    known = labels.where(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("label_id")).agg(
        F.max(labels[label_col]).cast("double").alias("label"))
    share = min(1.0, max_labelled / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("label_id", F.lit("fit")), F.lit(1_000_000))
    rows = checkpointed(measures.join(known.where(draw < int(share * 1_000_000)), measures["id"] == F.col("label_id"))
                        .select(*columns, "label", (F.pmod(draw, F.lit(5)) == 4).alias("aside")))
    model = fit(rows, columns)
    schema = T.StructType([measures.schema["id"], T.StructField("score", T.DoubleType())])

    def score(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model(x))], names=["id", "score"])

    return measures.mapInArrow(score, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; one document in five is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scores = score_quality(documents(spark, tables_dir), labels).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
