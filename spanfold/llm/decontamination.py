"""Find benchmark passages in training documents, and cut them out or drop the documents.

Every benchmark text is turned into windows of consecutive words. The windows form a hash set that
every task holds; documents are scanned window by window against it. A benchmark too large to hold
at once is taken in blocks, one scan per block, so that memory stays bounded and no item is skipped.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import alnum_words, checkpointed, documents, map_texts

#: Consecutive words that make a match.
WINDOW_WORDS = 10
#: Bytes of benchmark text whose windows a task holds at once.
BLOCK_BYTES = 2_000_000

_FIELDS = [T.StructField("n_words", T.LongType()),
           T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
           T.StructField("items", T.ArrayType(T.StringType()))]


def window_sets(items: list[tuple[str | None, bytes | None]], window: int) -> dict[int, dict[tuple, set]]:
    """By window length: each window of words and the items that hold it. Shorter items are one window."""
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = alnum_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            found[size][tuple(words[i:i + size])].add(item)
    return {size: dict(held) for size, held in found.items()}


def scan(words: list[bytes], windows: dict[int, dict[tuple, set]]) -> tuple[list[list[int]], set]:
    """Word ranges [from, to) of ``words`` that windows cover, merged, and the items they come from."""
    hits, items = [], set()
    for size, held in windows.items():
        runs = [words[i:] for i in range(size)]
        if held.keys().isdisjoint(zip(*runs)):
            continue
        for i, run in enumerate(zip(*runs)):
            if run in held:
                hits.append((i, i + size))
                items |= held[run]
    spans: list[list[int]] = []
    for start, end in sorted(hits):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans, items


def _scan_block(docs: DataFrame, key: Column, text: Column, block: list, window: int) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(block)

    def open_task():
        windows = window_sets(held.value, window)

        def work(texts):
            n, spans, items = [], [], []
            for text in texts:
                words = alnum_words(text)
                found, named = scan(words, windows)
                n.append(len(words))
                spans.append(found)
                items.append(sorted(x for x in named if x is not None))
            return n, spans, items
        return work

    return map_texts(docs, key, text, _FIELDS, open_task)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: Column, text: Column, item_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW_WORDS,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of docs: ``key``, its word count, the hit word ranges and the items found.

    Null or empty texts have no words and no hits. Benchmark rows without text match nothing; those
    without an item id count as hits but are not listed. Repeated rows each get their own result. An
    empty benchmark hits nothing.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"),
                             benchmark[item_text_col].cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    data = docs.select(key.alias("key"), text.alias("text"))
    out = None
    for i in range(blocks):
        block = [tuple(r) for r in items.where(part == i).collect()]
        more = i + 1 < blocks
        row = F.struct("key", *(["text"] if more else []), *(["spans", "items"] if out is not None else []))
        out = _scan_block(data, row, F.col("text"), block, window)
        earlier = "spans" in out.schema["key"].dataType.names
        out = out.select("key.key", *(["key.text"] if more else []), "n_words",
                         *(F.concat(f"key.{c}", c).alias(c) if earlier else F.col(c) for c in ("spans", "items")))
        data = out = checkpointed(out) if more else out
    return out.select("key", "n_words", _merged("spans").alias("spans"),
                      F.array_sort(F.array_distinct("items")).alias("items"))


def _merged(spans: str) -> Column:
    """Ranges in order, with overlapping ones joined."""
    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.array(last[0], F.greatest(last[1], x[1]))))
        return F.when((F.size(done) > 0) & (x[0] <= F.try_element_at(done, F.lit(-1))[1]), joined).otherwise(
            F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<array<bigint>>"), add)


def clean_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                    max_hit_share: float = 0.0) -> DataFrame:
    """docs without the rows of which benchmark windows cover more than ``max_hit_share`` of the words."""
    hits = benchmark_hits(docs, benchmark, F.struct(*(docs[c] for c in docs.columns)), docs[text_col])
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return hits.where(covered <= F.col("n_words") * F.lit(max_hit_share)).select("key.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark table, how many words, and from which items."""
    docs = documents(spark, tables_dir)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = benchmark_hits(docs, benchmark, docs["doc_id"], docs["text"])
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return hits.select(F.col("key").alias("doc_id"), "n_words", covered.alias("n_hit"),
                       F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (covered > 0).alias("contaminated"))
