"""Learned decision lists: readable threshold rules that tell poor documents from good ones.

Sequential covering learns one rule at a time from labelled statistics. A rule grows by adding the
threshold that best separates the poor rows it covers from the good ones, is pruned on rows set
aside, and its rows are then removed before the next rule is learned. The list becomes one ordered
Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.llm.statistics import labelled_rows, shares, with_counts
from spanfold.llm.texts import checkpointed, documents

#: Labelled rows that the rules are learned from, at most about so many.
MAX_LABELLED = 50_000


class Threshold(NamedTuple):
    """One threshold: ``measure >= bound`` if above, else ``measure <= bound``."""

    measure: str
    above: bool
    bound: float

    def holds(self, column):
        return column >= self.bound if self.above else column <= self.bound


Rule = tuple[Threshold, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    held = np.ones(n, dtype=bool)
    for test in rule:
        held &= test.holds(values[test.measure])
    return held


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, bounds: dict[str, np.ndarray], max_tests: int) -> Rule:
    rule: Rule = ()
    held = np.ones(len(poor), dtype=bool)
    while len(rule) < max_tests and (held & ~poor).any():
        p0, n0 = (held & poor).sum(), (held & ~poor).sum()
        best, gain = None, 1e-9
        for name, cuts in bounds.items():
            order = np.searchsorted(cuts, values[name][held], side="left")
            for above in (True, False):
                at = order if not above else np.searchsorted(cuts, values[name][held], side="right")
                p = np.bincount(at[poor[held]], minlength=len(cuts) + 1)
                n = np.bincount(at[~poor[held]], minlength=len(cuts) + 1)
                if above:  # value >= cut k: at > k
                    p, n = (c[::-1].cumsum()[::-1][1:] for c in (p, n))
                else:  # value <= cut k: at <= k
                    p, n = (c.cumsum()[:-1] for c in (p, n))
                with np.errstate(divide="ignore", invalid="ignore"):
                    gains = np.where(p > 0, p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))), 0)
                k = int(gains.argmax())
                if gains[k] > gain:
                    best, gain = Threshold(name, above, float(cuts[k])), gains[k]
        if best is None:
            break
        rule += (best,)
        held = _covered(rule, values, len(poor))
    return rule


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9, min_rows: int = 5,
                max_tests: int = 4, max_rules: int = 12, cuts: int = 64) -> list[Rule]:
    """An ordered list of rules, each covering mostly poor rows. Without poor rows, or good ones, none."""
    aside = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), dtype=bool)
    bounds = {k: np.unique(np.quantile(v, np.linspace(0, 1, cuts))) for k, v in values.items()} if len(poor) else {}
    rules: list[Rule] = []

    def worth(rule: Rule, rows: np.ndarray) -> tuple[float, int]:
        held = _covered(rule, values, len(poor)) & rows
        p, n = int((held & poor).sum()), int((held & ~poor).sum())
        return (p + 1) / (p + n + 2), p + n

    while len(rules) < max_rules and (left & poor & ~aside).any() and (~poor).any():
        rows = left & ~aside
        rule = _grow({k: v[rows] for k, v in values.items()}, poor[rows], bounds, max_tests)
        if not rule:
            break
        rule = max((rule[:i] for i in range(len(rule), 0, -1)), key=lambda r: worth(r, left & aside)[0])
        precision, covered = worth(rule, left)
        if precision < min_precision or covered < min_rows:
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(poor))
    return rules


def as_condition(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """False where the first rule that applies, or any later one, finds a row poor; else true."""
    verdict = None
    for rule in rules:
        held = F.lit(True)
        for test in rule:
            held = held & test.holds(columns[test.measure])
        verdict = F.when(held, False) if verdict is None else verdict.when(held, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """For each row of docs: ``id``, the counts of its text and ``good``, the verdict of the learned list.

    Null and empty texts have counts of 0 and are judged like any other. Without labelled rows of both
    kinds no rule is learned, and every document is good. Repeated rows each get their own result.
    """
    counts = checkpointed(with_counts(docs, docs[id_col], docs[text_col]).withColumnRenamed("key", "id"))
    columns = shares()
    known = labelled_rows(counts.select("id", *(c.alias(k) for k, c in columns.items())), labels, list(columns),
                          id_col, label_col, max_labelled)
    rules = learn_rules({k: known[k].to_numpy(dtype=float) for k in columns}, known["label"].to_numpy() < 0.5)
    return counts.withColumn("good", as_condition(rules, columns))


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass fixed limits on length and repetition and the rules learned from labels."""
    judged = judge(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"))
