"""Counts over whole texts that quality rules and classifiers work on."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import map_texts, spaced_words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_bangs", "n_marks", "n_twin_words")

_SPACE = b" \t\n\v\f\r"
_INNER = bytes(range(0x80, 0xC0))
_CLASSES = {"n_symbols": b"#*$%&|<>", "n_upper": bytes(range(0x41, 0x5B)), "n_digits": b"0123456789",
            "n_bangs": b"!?", "n_marks": b".,;:"}


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = reach = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(reach, i)
            reach = i + 3
    return covered


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of COUNTS for one text; all 0 for none."""
    text = text or b""
    words = spaced_words(text)
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    of = {name: len(text) - len(text.translate(None, chars)) for name, chars in _CLASSES.items()}
    of |= {"n_words": len(words), "word_chars": len(text.translate(None, _SPACE + _INNER)),
           "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": repeated_words(words), "n_lines": len(lines),
           "n_distinct_words": len(set(words)), "n_twin_words": sum(map(bytes.__eq__, words, words[1:]))}
    return tuple(of[name] for name in COUNTS)


def with_counts(docs: DataFrame, key: Column, text: Column) -> DataFrame:
    """For each row of docs: ``key`` and the counts of its text."""
    def open_task():
        return lambda texts: list(zip(*map(text_counts, texts)))

    return map_texts(docs, key, text, [T.StructField(c, T.LongType()) for c in COUNTS], open_task)


def shares() -> dict[str, Column]:
    """Measures of the counts that do not grow with a text's length, by name; 0 for an empty text."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"), "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"), "bang_share": share("n_bangs", "n_words"),
        "mark_share": share("n_marks", "n_words"), "repeat_share": share("n_repeat_words", "n_words"),
        "twin_share": share("n_twin_words", "n_words"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "distinct_share": share("n_distinct_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "log_words": F.log1p(F.col("n_words").cast("double")),
    }


def labelled_rows(measures: DataFrame, labels: DataFrame, columns: list[str], id_col: str, label_col: str,
                  max_rows: int):
    """Up to about ``max_rows`` rows of measures that carry a label, as pandas, the same on every run.

    Rows are chosen by a hash of their id. Ids with several labels take the highest; null labels are left out.
    """
    known = labels.where(labels[label_col].isNotNull()).groupBy(labels[id_col].alias("label_id")).agg(
        F.max(labels[label_col]).cast("double").alias("label"))
    total = known.count()
    chosen = F.pmod(F.xxhash64("label_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(
        1.0, max_rows / max(total, 1)))
    joined = measures.join(known.where(chosen), measures["id"] == F.col("label_id"))
    return joined.select("id", "label", *columns).toPandas().sort_values(["id", *columns]).reset_index(drop=True)
