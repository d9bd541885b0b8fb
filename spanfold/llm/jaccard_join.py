"""Exact Jaccard similarity join of documents on their word shingles.

Two sets that are similar enough share a token among their rarest few, their prefixes. The join
1. counts in how many distinct sets each shingle occurs, so that prefixes hold the rarest ones;
2. drops every set whose prefix holds only shingles of its own, which is most of them;
3. brings sets that share prefix shingles together, through connected components of sets and shingles;
4. compares within each group. There a set with many likely candidates takes a longer prefix, of
   which a partner must share correspondingly many shingles before the two are compared in full. Sets
   too short to have that many in common with a similar set keep the shorter prefix.

Equal sets are compared once. No pairs are emitted: a group returns one link per linked set. Groups
too large for one task are split into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.components import connected_components
from spanfold.llm.hashing import folded, mixed, shingle_sets
from spanfold.llm.parts import packed, schema, unpacked
from spanfold.llm.texts import LOWER_CASE, checkpointed, documents, map_texts, text_groups
from spanfold.session import ship_package

#: Shingles that one task groups at once, at most. Parts are planned to be half as large.
PART_SHINGLES = 800_000
#: Sets, and shared shingles of all of them, that a block is planned to hold when a group is compared.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 200_000
#: Shared prefix shingles that may be asked for, by how many candidates a set is likely to have.
MATCHES = ((1, 0), (4, 64), (16, 512))

_U = np.uint64


def least_common(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set has in common with every similar set, at the least."""
    return -(-percent * size // 100)


def prefix_length(size: np.ndarray, percent: int, matches: int = 1) -> np.ndarray:
    """Rarest shingles of a set of which a similar set must share ``matches``, at most ``least_common``."""
    return size - least_common(size, percent) + matches


def _sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text of each shingle, the shingles, and for each text the size and hash of its set."""
    of, shingles = shingle_sets([t.translate(LOWER_CASE) if t else t for t in texts], words)
    size = np.bincount(of, minlength=len(texts))
    first = np.r_[0, np.cumsum(size)]
    return of, shingles, size, np.array([folded(shingles[first[i]:first[i + 1]]) for i in range(len(texts))], dtype=_U)


def set_keys(docs: DataFrame, key: Column, text: Column, words: int) -> DataFrame:
    """For each row of docs: ``key``, ``size`` of its shingle set and ``set``, equal for equal sets; null if empty."""
    def open_task():
        def work(texts):
            _, _, size, keys = _sets(texts, words)
            return size, pa.array(keys.view(np.int64), mask=size == 0)
        return work

    return map_texts(docs, key, text, [T.StructField("size", T.LongType()), T.StructField("set", T.LongType())],
                     open_task)


def _common_shingles(docs: DataFrame, text: Column, words: int, texts: int, part_size: int) -> np.ndarray:
    """Shingles in so many texts that they would fill half a part, found in a sample that grows with the need."""
    if texts < part_size / 2:
        return np.zeros(0, dtype=_U)
    drawn = docs.where(F.rand(7) < 50 / part_size)

    def open_task():
        def work(texts):
            of, shingles, size, _ = _sets(texts, words)
            return [np.split(shingles.view(np.int64), np.cumsum(size)[:-1])]
        return work

    found = map_texts(drawn, F.lit(0), text, [T.StructField("s", T.ArrayType(T.LongType()))], open_task)
    common = found.select(F.explode("s").alias("s")).groupBy("s").count().where("count >= 25").select("s").toPandas()
    return np.sort(common["s"].to_numpy(dtype=np.int64).view(_U))


def dealt_shingles(docs: DataFrame, text: Column, words: int, texts: int, shingles: int,
                   part_size: int = PART_SHINGLES) -> DataFrame:
    """The shingles of every set, in parts: bytes of (set, size, shingle, 0), or of the largest int if it is common.

    ``texts`` and ``shingles`` count all texts, copies included, as a task knows only the copies it has read.
    A shingle lies in one part with all its sets; the common ones of a set lie together in a part below 0.
    """
    parts = max(1, math.ceil(2 * shingles / part_size))
    held = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, text, words, texts, part_size))

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for group in text_groups(batch.column(0).to_pylist()):
                of, shingle, size, keys = _sets(group, words)
                fresh = np.array([k not in seen and not seen.add(k) for k in keys.tolist()], dtype=bool)[of]
                of, shingle = of[fresh], shingle[fresh]
                often = np.isin(shingle, held.value)
                part = np.where(often, -1 - (mixed(keys[of]) % _U(parts)).astype(np.int64),
                                (shingle % _U(parts)).astype(np.int64))
                if len(of):
                    yield packed(part, keys[of], size[of].astype(np.int32), shingle,
                                 np.where(often, np.int32(2**31 - 1), np.int32(0)))

    ship_package(docs.sparkSession)
    return docs.select(text.cast("binary").alias("text")).mapInArrow(by_shingle, schema(4))


def shared_shingles(dealt: DataFrame, shingles: int, part_size: int = PART_SHINGLES) -> DataFrame:
    """Every shingle that two or more distinct sets hold, by set: bytes of (set, size, shingle, sets with it)."""
    parts = max(1, math.ceil(2 * shingles / part_size))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        keys, size, shingle, times = unpacked(table, _U, np.int32, _U, np.int32)
        order = np.lexsort((keys, shingle))
        keys, size, shingle = keys[order], size[order], shingle[order]
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (keys[1:] != keys[:-1])]
        keys, size, shingle = keys[new], size[new], shingle[new]
        if key[0].as_py() >= 0:
            _, at, n = np.unique(shingle, return_inverse=True, return_counts=True)
            times = n[at].astype(np.int32)
        else:
            times = np.full(len(keys), 2**31 - 1, dtype=np.int32)
        shared = times > 1
        part = (mixed(keys[shared]) % _U(parts)).astype(np.int64)
        return pa.Table.from_batches([packed(part, keys[shared], size[shared], shingle[shared], times[shared])])

    return dealt.groupBy("part").applyInArrow(count, schema(4))


def candidate_sets(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that may have a similar one: ``set``, ``size``, its ``rare`` prefix shingles that others hold,
    and ``shared``, the bytes of all its shared shingles, rarest first."""
    def choose(table: pa.Table) -> pa.Table:
        keys, size, shingle, times = unpacked(table, _U, np.int32, _U, np.int32)
        order = np.lexsort((shingle, times, keys))
        keys, size, shingle = keys[order], size[order].astype(np.int64), shingle[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
        ends = np.r_[first[1:], len(keys)].astype(np.int64)
        rare = prefix_length(size[first], percent) - (size[first] - (ends - first))  # its own shingles come first
        kept = np.flatnonzero(rare > 0)
        return pa.table({
            "set": keys[first[kept]].view(np.int64), "size": size[first[kept]],
            "rare": pa.array([shingle[first[i]:first[i] + rare[i]].view(np.int64) for i in kept], pa.list_(pa.int64())),
            "shared": pa.array([shingle[first[i]:ends[i]].tobytes() for i in kept], pa.binary())})

    return shared.groupBy("part").applyInArrow(choose, "set bigint, size bigint, rare array<bigint>, shared binary")


def _overlaps(lists: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many values each of lists has in common with each of others."""
    out = np.zeros((len(lists), len(others)), dtype=np.float32)
    values = np.concatenate([*lists, *others])
    row = np.repeat(np.arange(len(lists) + len(others)), [len(x) for x in (*lists, *others)])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    used = times[column] > 1
    _, column = np.unique(column[used], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[used][order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        held = np.zeros((len(lists) + len(others), width), dtype=np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held[:len(lists)] @ held[len(lists):].T
    return out


def linked(sizes: list[np.ndarray], shared: list[list[np.ndarray]], percent: int) -> np.ndarray:
    """Which sets of one block are similar to which of another.

    ``sizes`` and ``shared`` hold, for either block, the size of each set and its shared shingles, rarest first.
    """
    own = [n - np.array([len(x) for x in s]) for n, s in zip(sizes, shared, strict=True)]
    candidates = np.zeros((len(sizes[0]), len(sizes[1])), dtype=bool)
    matches = [np.ones(len(n), dtype=np.int64) for n in sizes]
    for needed, likely in MATCHES:
        prefixes = [[x[:max(p, 0)] for x, p in zip(s, prefix_length(n, percent, needed) - o, strict=True)]
                    for n, s, o in zip(sizes, shared, own, strict=True)]
        common = _overlaps(*prefixes) >= needed
        if needed == 1:
            candidates = common
            found = common.sum(axis=1), common.sum(axis=0)
        else:  # a pair goes by the shorter of its two prefixes
            longer = np.minimum.outer(*matches) >= needed
            candidates &= common | ~longer
        following = [n for n in MATCHES if n[0] > needed][:1]
        for n, least in following:
            for side in (0, 1):
                matches[side][(found[side] >= least) & (least_common(sizes[side], percent) >= n)] = n
        if not following or not (np.minimum.outer(*matches) > needed).any():
            break
    rows, columns = np.flatnonzero(candidates.any(axis=1)), np.flatnonzero(candidates.any(axis=0))
    if len(rows):
        both = _overlaps([shared[0][i] for i in rows], [shared[1][i] for i in columns]).astype(np.int64)
        union = np.add.outer(sizes[0][rows], sizes[1][columns]) - both
        candidates[np.ix_(rows, columns)] &= 100 * both >= percent * union
    return candidates


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected with, for a symmetric matrix of links."""
    root = np.arange(len(links))
    left = np.ones(len(links), dtype=bool)
    for i in range(len(links)):
        if left[i]:
            reached = np.zeros(len(links), dtype=bool)
            edge = np.array([i])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(links[edge].any(axis=0) & ~reached)
            root[reached], left[reached] = i, False
    return root


def similar_sets(candidates: DataFrame, percent: int, block: int = BLOCK_SETS,
                 block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) that connect every two similar sets, directly or through others."""
    ship_package(candidates.sparkSession)
    edges = candidates.select(F.col("set").alias("a"), F.explode(F.transform("rare", lambda x: F.xxhash64(x))).alias("b"))
    repeated = edges.groupBy("b").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least < most")
    groups = connected_components(edges.join(repeated.select("b"), "b"))
    held = candidates.join(groups, F.col("set") == F.col("node")).select("set", "size", "shared", "root")
    weight = F.octet_length("shared") / 8  # a set is compared by its shared shingles, whatever their number
    blocks = held.groupBy("root").agg(F.greatest(F.count("*") / block, F.sum(weight) / block_shingles).alias("n")).select(
        "root", F.ceil("n").cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "mine").alias("i"), F.greatest(i, "mine").alias("j")))
    dealt = held.join(blocks, "root").withColumn("mine", mine).select(
        "set", "size", "shared", "root", "mine", F.explode(pairs).alias("pair"))

    def compare(table: pa.Table) -> pa.Table:
        keys, sizes, mine = (table[c].to_numpy() for c in ("set", "size", "mine"))
        shared = [np.frombuffer(x, dtype=_U) for x in table["shared"].to_pylist()]
        sides = [np.flatnonzero(mine == k) for k in np.unique(mine)]
        a, b = sides[0], sides[-1]
        links = np.zeros((len(keys), len(keys)), dtype=bool)
        links[np.ix_(a, b)] = linked([sizes[a], sizes[b]], [[shared[i] for i in x] for x in (a, b)], percent)
        root = _roots(links | links.T)
        other = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"a": keys[other], "b": keys[root[other]]})

    return dealt.groupBy("root", "pair").applyInArrow(compare, "a bigint, b bigint")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80, part_size: int = PART_SHINGLES, block: int = BLOCK_SETS) -> DataFrame:
    """For each row of docs: ``id``, ``size`` of its shingle set and ``component``, the smallest id it is linked with.

    Documents link when their sets of shingles of ``words`` words share at least ``percent`` in a hundred of
    their union, and are in one component when links connect them. A-Z counts as a-z. A text with fewer
    words is one shingle. Null texts and texts without words have size 0 and a component of their own. Equal
    ids are one node; null ids come last.
    """
    keys = checkpointed(set_keys(docs, docs[id_col], docs[text_col], words).withColumnRenamed("key", "id"))
    distinct = keys.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("least"))
    texts, shingles = keys.agg(F.count("set"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shared = shared_shingles(dealt_shingles(docs, docs[text_col], words, texts, shingles, part_size), shingles, part_size)
    roots = connected_components(similar_sets(checkpointed(candidate_sets(shared, percent)), percent, block))
    groups = distinct.join(roots, F.col("set") == F.col("node"), "left").select(
        "set", "least", F.coalesce("root", "set").alias("root"))
    smallest = groups.groupBy("root").agg(F.min("least").alias("component"))
    named = groups.join(smallest, "root").select(F.col("set").alias("_set"), "component")
    return keys.join(named, F.col("set") == F.col("_set"), "left").select(
        "id", "size", F.coalesce("component", "id").alias("component"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles that agree to 90 percent.

    Parts are larger than usual: of each set more shingles then lie together, and its key compresses better on disk.
    """
    found = similar_documents(documents(spark, tables_dir), words=3, percent=90, part_size=5 * PART_SHINGLES)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                        F.col("component").alias("component_id"))
