"""Language identification as a mixture: which languages a text is written in, and in what shares.

A language model per language counts byte n-grams of labelled texts. Each word of a text then has a
likelihood in every language, and expectation-maximisation finds the shares that explain the words
best. A language stays in the mixture only if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import documents, map_texts
from spanfold.session import ship_package

#: Bytes of an n-gram, and the buckets that n-grams are counted in.
GRAM, BUCKETS = 4, 1 << 16
#: Languages a model may hold; with more, fitting stops with an error.
MAX_LANGUAGES = 256
#: The language of texts without letters.
UNKNOWN = "und"

_KEPT = np.full(256, 0x20, dtype=np.uint32)  # letters as they are, A-Z in lower case, all else a blank
_KEPT[0x61:0x7B] = np.arange(0x61, 0x7B)
_KEPT[0x41:0x5B] = np.arange(0x61, 0x7B)
_KEPT[0x80:] = np.arange(0x80, 0x100)


def grams(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, word number and text number of every n-gram that starts in or just before a word."""
    joined = b" ".join([t or b"" for t in texts]) + b" " * GRAM
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    codes = _KEPT[np.frombuffer(joined, dtype=np.uint8)]
    n = len(codes) - GRAM
    hashed = codes[:n].copy()
    for i in range(1, GRAM):
        hashed = hashed * np.uint32(0x01000193) ^ codes[i:n + i]
    hashed = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    blank = codes[:n] == 0x20
    used = np.flatnonzero(~blank | (codes[1:n + 1] != 0x20))
    word = np.cumsum(blank)[used]
    return hashed[used], word, np.searchsorted(ends, used, side="right")


class LanguageModel:
    """Log-likelihoods of n-gram buckets by language, and the mixture inference over them."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.5):
        self.languages = languages
        total = counts.sum(axis=1, keepdims=True)
        self.log_p = np.log((counts + smoothing) / (total + smoothing * BUCKETS)).T.astype(np.float32)

    def mixtures(self, texts: list[bytes | None], penalty: float, rounds: int = 12) -> np.ndarray:
        """Shares of the languages in each text (texts x languages)."""
        bucket, word, text = grams(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        if not len(bucket):
            return shares
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])])
        log_p = np.add.reduceat(self.log_p[bucket], first, axis=0, dtype=np.float64)
        at = text[first]
        begins = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        sizes = np.diff(np.r_[begins, len(at)])
        alone = np.add.reduceat(log_p, begins, axis=0)
        best = alone.argmax(axis=1)
        shares[at[begins], best] = 1
        # The log-likelihood is concave in the shares, so its slope at the best single language bounds every gain.
        ratio = np.exp(np.minimum(log_p - log_p[np.arange(len(at)), np.repeat(best, sizes)][:, None], 50))
        bound = np.add.reduceat(ratio, begins, axis=0) - sizes[:, None]
        for i in np.flatnonzero(bound.max(axis=1) > penalty):
            part = slice(begins[i], begins[i] + sizes[i])
            shares[at[begins[i]]] = self._select(log_p[part], alone[i, best[i]], shares[at[begins[i]]], penalty, rounds)
        return shares

    def _select(self, log_p, single: float, alone: np.ndarray, penalty: float, rounds: int) -> np.ndarray:
        """The language set with the best penalised likelihood, dropping the smallest share each time."""
        top = log_p.max(axis=1, keepdims=True)
        p = np.exp(log_p - top)
        held = np.arange(p.shape[1])
        best, chosen = single - penalty, alone
        share = np.full(len(held), 1 / len(held))
        while len(held) > 1:
            for _ in range(rounds):
                part = p[:, held] * share
                share = (part / part.sum(axis=1, keepdims=True)).mean(axis=0)
            value = np.log(p[:, held] @ share).sum() + top.sum() - penalty * len(held)
            if value > best:
                best, chosen = value, np.zeros(p.shape[1])
                chosen[held] = share
            keep = np.arange(len(held)) != share.argmin()
            held, share = held[keep], share[keep] / share[keep].sum()
        return chosen


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Count n-grams by language over all rows that have a text and a language; None without any."""
    ship_package(docs.sparkSession)
    known = docs.select(docs[lang_col].cast("string").alias("lang"), docs[text_col].cast("binary").alias("text")
                        ).where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches):
        counts: dict[str, np.ndarray] = {}

        def rows():
            for lang, held in counts.items():
                used = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used),
                                                  pa.array(held[used])], names=["lang", "bucket", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if lang not in counts and len(counts) >= MAX_LANGUAGES:
                    yield from rows()
                held = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                bucket = grams([text])[0]
                held += np.bincount(bucket, minlength=BUCKETS)
        yield from rows()

    counted = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n"))
    found = counted.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(
        MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    if not found:
        return None
    found.sort(key=lambda r: r["lang"])
    counts = np.zeros((len(found), BUCKETS))
    for i, row in enumerate(found):
        for bucket, n in row["counts"]:
            counts[i, bucket] = n
    return LanguageModel([r["lang"] for r in found], counts)


def language_shares(docs: DataFrame, model: LanguageModel | None, key: Column, text: Column,
                    penalty: float = 12.0) -> DataFrame:
    """For each row of docs: ``key``, ``lang`` (the largest share), ``score`` (that share) and all ``shares``.

    Null texts, texts without letters, and all texts when there is no model are ``und`` with score 0.
    Repeated rows each get their own result.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
              T.StructField("shares", T.MapType(T.StringType(), T.DoubleType()))]

    def open_task():
        model = held.value

        def work(texts):
            if model is None:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
            found = model.mixtures(texts, penalty)
            top = found.argmax(axis=1)
            lettered = [bool(t) and (t.isalpha() or any(map(str.isalpha, t.decode("utf-8", "replace"))))
                        for t in texts]
            return ([model.languages[k] if ok else UNKNOWN for k, ok in zip(top, lettered, strict=True)],
                    [float(row[k]) if ok else 0.0 for row, k, ok in zip(found, top, lettered, strict=True)],
                    [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row)] if ok else []
                     for row, ok in zip(found, lettered, strict=True)])
        return work

    return map_texts(docs, key, text, fields, open_task)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; one document in four is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit(docs.where(~held_out))
    found = language_shares(docs, model, docs["doc_id"], docs["text"]).withColumnRenamed("key", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "shares")
