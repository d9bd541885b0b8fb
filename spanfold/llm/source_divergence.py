"""Show in which sources of a language the words differ from those of its other sources, and which words do.

The counts form one matrix for each language: a row for each source, a column for each term. Most of it is zero.
Blocks of columns are held as quadtrees that store only quadrants with a count in them. Two sources are
compared by descending both rows' quadrants together: where both are empty the descent stops, as all their terms
add the same amount, which is priced by one multiplication. Only terms that one of the two sources holds are visited.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanfold.llm.texts import checkpointed, documents, text_groups
from spanfold.session import ship_package

#: Shares of terms are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000
#: Counts in one block of columns, and nodes that a descent expands at once.
BLOCK_CELLS, NODES = 200_000, 500_000

_APART = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TERMS = bytes.maketrans(bytes(range(0x41, 0x5B)) + _APART, bytes(range(0x61, 0x7B)) + b" " * len(_APART))


def term_counts(docs: DataFrame, lang: Column, source: Column, text: Column) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of texts ``texts`` that hold it."""
    fields = "lang string, source string, term string, n bigint, texts bigint"

    def count(batches):
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def handed_on():
            rows = [(*group, term.decode(), n, texts[term]) for group, (times, texts) in held.items()
                    for term, n in times.items()]
            held.clear()
            types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                              names=["lang", "source", "term", "n", "texts"])

        for batch in batches:
            groups, start = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), 0
            for part in text_groups(batch.column(2).to_pylist()):
                for group, text in zip(groups[start:], part):
                    terms = text.translate(_TERMS).split() if text else []
                    times, texts = held.setdefault(group, (Counter(), Counter()))
                    times.update(terms)
                    texts.update(set(terms))
                start += len(part)
                if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                    yield handed_on()
        yield handed_on()

    ship_package(docs.sparkSession)
    found = docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text")).mapInArrow(
        count, fields)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in UNITs, at least 1; null without terms."""
    whole = F.nullif(total + terms, F.lit(0)).cast("decimal(19,0)")
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"), whole) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


class Quadtree:
    """The quadrants of a matrix that hold a value, level by level: single cells first, then squares of 2, 4, ..."""

    def __init__(self, row: np.ndarray, column: np.ndarray, rows: int) -> None:
        self.rows, self.height = rows, max(1, int(rows - 1).bit_length())
        self.width = (int(column.max()) >> self.height) + 1 if len(column) else 0
        self.levels = [np.unique(self._code(row >> i, column >> i, i)) for i in range(self.height + 1)]

    def _code(self, row: np.ndarray, column: np.ndarray, level: int) -> np.ndarray:
        return row * (self.width << (self.height - level)) + column

    def find(self, row: np.ndarray, column: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each quadrant holds a value, and its place in the level if so."""
        held, code = self.levels[level], self._code(row, column, level)
        place = np.minimum(np.searchsorted(held, code), len(held) - 1)
        return held[place] == code, place

    def row_pairs(self):
        """Arrays (a, b, column) of every two rows a < b and every column in which either holds a value."""
        top = self.levels[-1]
        todo = [(self.height, np.zeros_like(top), np.zeros_like(top), top)] if len(top) else []
        while todo:
            level, a, b, column = todo.pop()
            if len(a) > NODES:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:], column[half:])]
                a, b, column = a[:half], b[:half], column[:half]
                todo += [(level, a, b, column)]
            elif level == 0:
                yield a, b, column
            else:
                child = np.arange(8)
                a, b, column = (np.add.outer(2 * x, child >> i & 1).ravel() for i, x in enumerate((a, b, column)))
                kept = (a < b if level == 1 else a <= b) & (b << (level - 1) < self.rows)
                a, b, column = a[kept], b[kept], column[kept]
                kept = self.find(a, column, level - 1)[0] | self.find(b, column, level - 1)[0]
                todo.append((level - 1, a[kept], b[kept], column[kept]))


def _pair_sums(table: pa.Table) -> pa.Table:
    """For every two sources of a block that hold terms: the terms visited, and what they add in either direction.

    Rows without a term carry the share ``p`` of a term that source ``g`` does not hold.
    """
    empty = table["term"].is_null().to_numpy()
    g, p = (table[c].to_numpy().astype(np.int64) for c in ("g", "p"))
    absent = np.zeros(int(g.max()) + 1, dtype=np.int64)
    absent[g[empty]] = p[empty]
    term = table["term"].combine_chunks().dictionary_encode().indices.fill_null(0).to_numpy().astype(np.int64)
    row, column, share = g[~empty], term[~empty], p[~empty]
    tree = Quadtree(row, column, len(absent))
    shares = np.zeros(len(tree.levels[0]), dtype=np.int64)
    if len(row):
        shares[tree.find(row, column, 0)[1]] = share
    sums: list[np.ndarray] = []
    for a, b, at in tree.row_pairs():
        pa_, pb = (np.where(held, shares[place], absent[x]) for x in (a, b) for held, place in [tree.find(x, at, 0)])
        apart = (pa_ - pb) ** 2
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, int)
        if len(first):
            sums.append(np.array([a[first], b[first], np.diff(np.r_[first, len(a)]),
                                  np.add.reduceat((apart // pb)[order], first),
                                  np.add.reduceat((apart // pa_)[order], first)]))
    lang = table["lang"][0].as_py()
    a, b, seen, value, back = np.hstack(sums) if sums else np.zeros((5, 0), dtype=np.int64)
    return pa.table({"lang": pa.array([lang] * (2 * len(a)), pa.string()), "g": np.r_[a, b], "other": np.r_[b, a],
                     "seen": np.r_[seen, seen], "value": np.r_[value, back]})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_texts: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source's words are from those of every other source of its language, and its most telling terms.

    A source's share p of a term is smoothed, so that no share is 0, and counted in UNITs; terms in fewer than
    ``min_texts`` texts of the language are left out. Returns ``lang, source, part, item, value, rank``. In
    part ``pair`` the item is another source and the value the sum of (p - q)^2 / q over all terms, q being
    the other's share. In part ``term`` the item is a term that the source uses more than its language does (q), the
    value is the term's own part of such a sum, and only the first ``top_terms`` are given. Ranks start at 1, largest
    value first, then in byte order of the item. Null languages, sources and texts count as empty ones; repeated
    rows count each time.
    """
    lang, source = (F.coalesce(docs[c], F.lit("")) for c in (lang_col, source_col))
    terms = checkpointed(term_counts(docs, lang, source, docs[text_col]).groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("held")
    ).where(F.col("texts") >= min_texts))  # one entry for each source, of which there are few
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"),
                                      F.ceil(F.sum(F.size("held")) / BLOCK_CELLS).alias("blocks"))
    cells = terms.select("lang", "term", "total", F.explode("held").alias("c")).select("lang", "term", "total", "c.*")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("source_total"))
    groups = checkpointed(
        docs.select(lang.alias("lang"), source.alias("source")).distinct().join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .withColumn("g", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .fillna(0, ["terms", "source_total"])
        .withColumn("absent", _share(F.lit(0), F.col("source_total"), F.col("terms"))))

    shares = cells.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("source_total"), F.col("terms")))
    telling = shares.withColumn("q", _share(F.col("total"), F.col("lang_total"), F.col("terms"))).where("p > q")
    found = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           _excess(F.col("p"), F.col("q")).alias("value"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    every = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("string").alias("term"),
        "g", F.col("absent").alias("p"))
    sums = shares.select("lang", block.alias("block"), "term", "g", "p").unionByName(every).groupBy("lang", "block").applyInArrow(
        _pair_sums, "lang string, g bigint, other bigint, seen bigint, value bigint").groupBy("lang", "g", "other").agg(
        F.sum("seen").alias("seen"), F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("g").alias("other"), F.col("absent").alias("q"))
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * F.coalesce(_excess(F.col("absent"), F.col("q")), F.lit(0))
    pairs = groups.join(others, "lang").where("g != other").join(sums, ["lang", "g", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + unseen).alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(found).where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(documents(spark, tables_dir))
