"""Delete repeated lines and passages of lines across a corpus, keeping the first copy of each.

Every document is a sequence of line ids. Prefix doubling names the first 1, 2, 3 and 4 lines of each
suffix of these sequences: the name of a longer run is made of the names of two shorter ones.
Suffixes with the same name form an interval of the suffix array whose longest common prefix is at
least that long. A repeated run counts by its bytes, or by its lines if they are very short. Only runs
are compared that no longer count without their first or their last line: every line of a longer
repeated run lies in a repeated run of this kind, so they reveal it as a whole.

Only built-in DataFrame functions are used. A name's first place is found by an aggregation that
combines before the shuffle, so a line that stands in every document costs no task more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanfold.llm.texts import checkpointed, documents

#: A repeated run of lines, or a single line, counts from this many bytes on.
RUN_BYTES = 20
#: Runs of fewer bytes count from this many lines with text on.
RUN_LINES = 4


def _paired(names: str, following: str, held: int) -> Column:
    """Names of runs made of names[i], which stands for ``held`` lines, and the run of ``following`` after it."""
    used = F.greatest(F.size(following) - held, F.lit(0))
    return F.zip_with(F.slice(names, F.lit(1), used), F.slice(following, F.lit(held + 1), used), lambda x, y: F.struct(
        x["start"].alias("start"), y["end"].alias("end"), F.xxhash64(x["a"], y["a"]).alias("a"),
        F.xxhash64(x["b"], y["b"]).alias("b"), (x["bytes"] + y["bytes"]).alias("bytes"),
        x["first"].alias("first"), y["last"].alias("last")))


def _least_runs(names: str, lines: int, run_bytes: int, run_lines: int) -> Column:
    """Those of ``names``, each of so many lines, that count, but not without their first or their last line.

    Two lines count together also if there are lines without text between them, which belong to their run.
    """
    def counts(x: Column) -> Column:
        least = x["bytes"] - F.greatest(x["first"], x["last"]) < run_bytes
        if lines == 2:
            least |= x["end"] - x["start"] > 1
        return least if lines == run_lines else least & (x["bytes"] >= run_bytes)

    return F.transform(F.filter(names, counts), lambda x: F.struct(
        x["a"].alias("a"), x["b"].alias("b"), x["start"].alias("start"), x["end"].alias("end")))


def _suffix_names(rows: DataFrame, run_bytes: int, run_lines: int) -> DataFrame:
    """For each row and each run of lines that could be a repeat: its lines, first and last, and its name."""
    def named_line(x: Column, i: Column) -> Column:
        size = F.octet_length(x)
        return F.struct(i.alias("start"), i.alias("end"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"),
                        size.alias("bytes"), size.alias("first"), size.alias("last"), x.rlike(r"\S").alias("filled"))

    line = F.transform(F.split("text", "\n", -1), named_line)
    named = rows.select("id", "version", F.filter(line, lambda x: x["filled"]).alias("names1"))
    for lines in range(2, run_lines + 1):
        held = 1 << (lines - 1).bit_length() - 1  # the longest doubled name that leaves a line
        named = named.withColumn(f"names{lines}", _paired(f"names{held}", f"names{lines - held}", held))
    runs = F.concat(*(_least_runs(f"names{n}", n, run_bytes, run_lines) for n in range(1, run_lines + 1)))
    return named.select("id", "version", F.explode(runs).alias("run")).select("id", "version", "run.*")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   run_bytes: int = RUN_BYTES, run_lines: int = RUN_LINES) -> DataFrame:
    """For each document with repeats: ``id``, ``version`` (a hash of its text) and ``removed``, line numbers from 0.

    A line is a repeat if it lies in a run of one or more lines with text that has ``run_bytes`` bytes or
    ``run_lines`` lines, and the same run stands earlier: in a document with a smaller id, or further up in
    its own. Lines without text do not count towards a run. Null ids come before all others. Rows equal in
    id and text are one document.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")).where(
        "text IS NOT NULL").withColumn("version", F.xxhash64("text"))
    runs = checkpointed(_suffix_names(rows, run_bytes, run_lines))
    place = F.struct("id", "version", "start")
    first = runs.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last")
    later = runs.join(first, ["a", "b"]).where(F.col("first") < place)
    numbers = later.select("id", "version", F.explode(F.sequence("start", "end")).alias("line"))
    return numbers.groupBy("id", "version").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """For each row of docs: ``row`` (all its columns), ``removed`` line numbers and ``text``, what is left.

    Null texts stay null and empty texts empty. Documents with nothing removed keep their text byte for byte.
    """
    found = repeated_lines(docs, id_col, text_col, **limits).withColumnsRenamed({"id": "_id", "version": "_version"})
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs[id_col].alias("id"),
                       docs[text_col].cast("string").alias("text"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    lines = F.split("text", "\n", -1)
    ends = joined.select("row", "text", "removed", lines.alias("lines"))
    gaps = F.zip_with(F.concat(F.array(F.lit(-1)), "removed"), F.concat("removed", F.array(F.size("lines"))),
                      lambda after, before: F.slice("lines", after + 2, before - after - 1))
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(gaps), "\n"))
    return ends.select("row", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"), left.alias("text"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines and passages that stand earlier in the corpus."""
    found = without_repeats(documents(spark, tables_dir))
    return found.select("row.doc_id", F.size("removed").cast("bigint").alias("n_removed"), "removed", "text")
