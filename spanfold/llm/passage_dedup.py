"""Remove byte passages that stand in an earlier document, however they are cut or shifted.

A suffix array over every byte would hold many times the corpus. This one holds only chosen suffixes:
of the positions in each window of LENGTH bytes, the one whose next bytes have the smallest hash.
Equal windows choose the same position, so any repeated window is found at a suffix they share.

Suffixes are dealt out by ranges of their leading bytes' hash, between splitters taken from a sample,
and each range is sorted and compared in one task. A suffix stands for a few neighbouring windows. Where
all of them are equal to an earlier document's, they are repeats. Where only the leading bytes agree, or
where a range ends among equal leading bytes, the windows are compared one by one in a second pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.hashing import SEGMENT, mixed, prefix_sums, range_hashes
from spanfold.llm.parts import packed, schema, unpacked
from spanfold.llm.texts import GROUP_BYTES, checkpointed, documents
from spanfold.session import ship_package

#: Bytes that must be equal.
LENGTH = 50
#: Leading bytes that a suffix is chosen and sorted by.
LEAD = 20
#: Suffixes, or windows, that one task compares.
PART_ROWS = 1_000_000
#: Documents that splitters are taken from, at most about so many.
SAMPLE_DOCS = 2_000

_U = np.uint64
_COLUMNS = (np.int64, np.uint32, np.uint32, np.uint8)  # order, version, first window, windows
_HASHES = (np.uint32, np.uint16, np.uint32, np.uint16)  # both hashes of a suffix, 48 bits each
_PLACE = _U((1 << 20) - 1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    held = 1
    while 2 * held <= width:
        values = np.minimum(values[:-held], values[held:])
        held *= 2
    return np.minimum(values[:len(values) - (width - held)], values[width - held:]) if held < width else values


def suffixes(joined: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chosen suffixes of the texts joined[start:end]: text number, first window, windows, lead hash, window hash.

    ``first window`` counts from the text's start; the window hash covers all bytes of the suffix's windows.
    """
    found = []
    codes = np.frombuffer(joined, dtype=np.uint8)
    for low in range(0, len(codes), SEGMENT):
        part = codes[low:low + SEGMENT + 2 * LENGTH]
        if len(part) < LENGTH:
            break
        sums = prefix_sums(part)
        at = np.arange(len(part) - LEAD + 1)
        lead = range_hashes(sums, at, at + LEAD)
        chosen = (_sliding_least((lead & ~_PLACE) | at.astype(_U), LENGTH - LEAD + 1) & _PLACE).astype(np.int64)
        marks = np.zeros(len(chosen) + 1, dtype=np.int32)
        a = np.clip(start - low, 0, len(chosen))
        b = np.maximum(np.clip(end - LENGTH + 1 - low, 0, min(len(chosen), SEGMENT)), a)
        np.add.at(marks, a, 1)
        np.add.at(marks, b, -1)
        valid = np.r_[False, np.cumsum(marks[:-1]) > 0, False]
        change = np.r_[True, chosen[1:] != chosen[:-1], True]
        first = np.flatnonzero(valid[1:-1] & (~valid[:-2] | change[:-1]))
        last = np.flatnonzero(valid[1:-1] & (~valid[2:] | change[1:]))
        text = np.searchsorted(end, low + first, side="right")
        all_windows = mixed(range_hashes(sums, first, last + LENGTH) + (chosen[first] - first).astype(_U))
        found.append((text, low + first - start[text], last - first + 1, lead[chosen[first]] >> _U(16),
                      all_windows >> _U(16)))
    return tuple(np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in zip(*found)) if found else tuple(
        np.zeros(0, dtype=k) for k in (np.int64, np.int64, np.int64, _U, _U))


def _first_copies(order: np.ndarray, lead: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sort by (lead, windows, order), where runs of equal (lead, windows) start, and each row's run."""
    by = np.lexsort((order, windows, lead))
    lead, windows = lead[by], windows[by]
    new = np.r_[True, (lead[1:] != lead[:-1]) | (windows[1:] != windows[:-1])] if len(by) else np.zeros(0, dtype=bool)
    return by, np.flatnonzero(new), np.cumsum(new) - 1


def _document_part(order: np.ndarray, version: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(order.view(_U) + version.astype(_U)) % _U(parts)).astype(np.int64)


class Splitters:
    """Ranges of (lead, windows), with about equal numbers of suffixes even where one lead is very frequent."""

    def __init__(self, lead: np.ndarray, windows: np.ndarray, parts: int):
        by = np.lexsort((windows, lead))
        at = by[np.linspace(0, len(by), parts, endpoint=False).astype(np.int64)[1:]] if len(by) else by
        self.lead, self.windows = lead[at], windows[at]

    def part(self, lead: np.ndarray, windows: np.ndarray) -> np.ndarray:
        part = np.searchsorted(self.lead, lead, side="left")
        for i in np.flatnonzero(self.cut(lead)):
            same = slice(part[i], np.searchsorted(self.lead, lead[i], side="right"))
            part[i] += np.searchsorted(self.windows[same], windows[i], side="right")
        return part

    def cut(self, lead: np.ndarray) -> np.ndarray:
        """Whether a range may end among the suffixes with this lead."""
        return np.isin(lead, self.lead)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Texts of about GROUP_BYTES joined: their bytes, starts, ends, orders, versions and row numbers in a batch."""
    for batch in batches:
        texts, order = batch.column("text").to_pylist(), batch.column("order").to_numpy()
        rows: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            rows.append(i)
            size += len(text)
            if size >= GROUP_BYTES or i + 1 == len(texts):
                held = [texts[k] for k in rows]
                end = np.cumsum([len(t) for t in held])
                yield (b"".join(held), end - [len(t) for t in held], end, order[rows],
                       np.array([zlib.crc32(t) for t in held], dtype=np.uint32), batch.slice(rows[0], len(rows)))
                rows, size = [], 0


def _halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (values & _U(0xFFFFFFFF)).astype(np.uint32), (values >> _U(32)).astype(np.uint16)


def _whole(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return low.astype(_U) | (high.astype(_U) << _U(32))


def _dealt(text, first, windows, lead, hashed, order, version, part_of, doc_parts: int) -> Iterator[pa.RecordBatch]:
    """Suffixes by part, in text order. Of equal ones only the earliest document's are still to be compared."""
    order, version = order[text], version[text]
    by, starts, run = _first_copies(order, lead, hashed)
    later = np.empty(len(by), dtype=bool)
    later[by] = order[by] > order[by][starts][run]
    if len(by):
        part = np.where(later, -1 - _document_part(order, version, doc_parts), part_of(lead, hashed))
        yield packed(part, order, version, first.astype(np.uint32), windows.astype(np.uint8), *_halves(lead),
                     *_halves(hashed))


def _compare(table: pa.Table, part: int, cut, doc_parts: int) -> pa.Table:
    """By document: suffixes whose windows are repeats (0) or must be compared one by one (1)."""
    order, version, first, windows, *halves = unpacked(table, *_COLUMNS, *_HASHES)
    lead, hashed = _whole(*halves[:2]), _whole(*halves[2:])
    if part < 0:  # repeats already
        told, state = np.ones(len(order), dtype=bool), np.zeros(len(order), dtype=np.uint8)
    else:
        by, starts, run = _first_copies(order, lead, hashed)
        order, version, first, windows, lead = (x[by] for x in (order, version, first, windows, lead))
        later = order > order[starts][run]
        group = np.cumsum(np.r_[True, lead[1:] != lead[:-1]]) - 1
        begins = np.flatnonzero(np.r_[True, lead[1:] != lead[:-1]])
        differ = run[np.r_[begins[1:], len(lead)] - 1] > run[begins]
        runs_order = order[starts]
        run_begins = run[begins]
        apart = np.minimum.reduceat(runs_order, run_begins) < np.maximum.reduceat(runs_order, run_begins)
        open_ = ((differ & apart)[group] | cut(lead)) & ~later
        told, state = later | open_, open_.astype(np.uint8)
    part = _document_part(order[told], version[told], doc_parts)
    return pa.Table.from_batches([packed(part, order[told], version[told], first[told], windows[told], state[told])])


def _merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sorted, disjoint ranges (rows of start, end) that cover the same bytes."""
    by = np.argsort(start, kind="stable")
    start, end = start[by], np.maximum.accumulate(end[by])
    new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return np.column_stack([start[new], end[np.r_[new[1:], len(start)] - 1]])


def _by_document(table: pa.Table) -> pa.Table:
    """For each document: the merged byte ranges of its repeats, and its suffixes still to be compared."""
    order, version, first, windows, state = unpacked(table, *_COLUMNS, np.uint8)
    by = np.lexsort((first, version, order))
    order, version, state = order[by], version[by], state[by]
    first, windows = first[by].astype(np.int64), windows[by].astype(np.int64)
    begins = np.flatnonzero(np.r_[True, (order[1:] != order[:-1]) | (version[1:] != version[:-1])])
    removed, opened = [], []
    for a, b in zip(begins, np.r_[begins[1:], len(order)], strict=True):
        gone, left = a + np.flatnonzero(state[a:b] == 0), a + np.flatnonzero(state[a:b] == 1)
        removed.append(_merged(first[gone], first[gone] + windows[gone] + LENGTH - 1).tobytes() if len(gone) else b"")
        opened.append(np.column_stack([first[left], windows[left]]).tobytes() if len(left) else None)
    return pa.table({"order": order[begins], "version": version[begins].astype(np.int64),
                     "removed": pa.array(removed, pa.binary()), "open": pa.array(opened, pa.binary())})


def with_repeats(rows: DataFrame) -> DataFrame:
    """rows (id, order, text, version) with ``removed``, lists of byte ranges, or null where nothing repeats.

    ``version`` is the text's CRC-32; it tells texts with the same id apart.
    """
    ship_package(rows.sparkSession)
    docs, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = int(size / (LENGTH - LEAD + 2) * 2 / PART_ROWS) + 1
    held = "order bigint, version bigint, removed binary, open binary"

    def sample(batches):
        for joined, start, end, *_ in _joined(batches):
            found = suffixes(joined, start, end)
            yield pa.RecordBatch.from_arrays([pa.array([x[::16].tobytes()]) for x in found[3:]], names=["lead", "windows"])

    if parts > 1:
        drawn = rows.where(F.rand(11) < SAMPLE_DOCS / max(docs, 1)).select("order", "text").mapInArrow(
            sample, "lead binary, windows binary").toPandas()
    else:
        drawn = {"lead": [], "windows": []}
    splitters = Splitters(*(np.frombuffer(b"".join(drawn[c]), dtype=_U) for c in ("lead", "windows")), parts)

    def choose(batches):
        for joined, start, end, order, version, _ in _joined(batches):
            yield from _dealt(*suffixes(joined, start, end), order, version, splitters.part, parts)

    def compare(key, table):
        return _compare(table, key[0].as_py(), splitters.cut, parts)

    found = checkpointed(rows.select("order", "text").mapInArrow(choose, schema(8)).groupBy("part").applyInArrow(compare, schema(5))
                         .groupBy("part").applyInArrow(_by_document, held))

    def one_by_one(batches):
        for joined, start, end, order, version, batch in _joined(batches):
            spans = [np.frombuffer(x, dtype=np.int64).reshape(-1, 2) for x in batch.column("open").to_pylist()]
            text = np.repeat(np.arange(len(spans)), [len(x) for x in spans])
            first, n = np.concatenate(spans).T
            text = np.repeat(text, n)
            first = np.repeat(first, n) + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
            hashed = _window_hashes(joined, start[text] + first)
            yield from _dealt(text, first, np.ones(len(text)), hashed >> _U(16), hashed & _U(0xFFFF), order, version,
                              lambda lead, _: (lead % _U(parts)).astype(np.int64), parts)

    def compare_windows(key, table):
        return _compare(table, key[0].as_py(), lambda lead: np.zeros(len(lead), dtype=bool), parts)

    # Both joins below take the same columns of the texts, so that Spark shuffles the texts once.
    texts = rows.join(found.where("open IS NOT NULL").drop("removed"), ["order", "version"])
    more = (texts.mapInArrow(one_by_one, schema(8)).groupBy("part").applyInArrow(compare_windows, schema(5))
            .groupBy("part").applyInArrow(_by_document, held))
    ranges = found.unionAll(more).where(F.octet_length("removed") > 0).groupBy("order", "version").agg(
        F.collect_list("removed").alias("removed"))
    return rows.join(ranges, ["order", "version"], "left")


def _window_hashes(joined: bytes, at: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH bytes at each place; places ascend."""
    codes, hashed = np.frombuffer(joined, dtype=np.uint8), np.empty(len(at), dtype=_U)
    for low in range(0, len(codes), SEGMENT):
        a, b = np.searchsorted(at, (low, low + SEGMENT))
        if b > a:
            sums = prefix_sums(codes[low:low + SEGMENT + LENGTH])
            hashed[a:b] = range_hashes(sums, at[a:b] - low, at[a:b] - low + LENGTH)
    return hashed


def without_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of docs: ``id``, its ``removed`` byte ranges [from, to), and ``kept``, the remaining bytes.

    A byte is removed if LENGTH bytes around it also stand in a document with a smaller id. Ids are
    integers; null ids come before all others. Null texts count as empty. Rows with equal ids do not remove
    each other's passages, so repeated rows give equal results.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[id_col].cast("bigint"), F.lit(-(1 << 63))).alias("order"),
                       F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias("text")).withColumn(
        "version", F.crc32("text"))
    schema_ = T.StructType([rows.schema["id"], T.StructField("removed", T.ArrayType(T.ArrayType(T.LongType()))),
                            T.StructField("kept", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                spans, kept = [], []
                for text, removed in zip(part.column("text").to_pylist(), part.column("removed").to_pylist(), strict=True):
                    ranges = np.frombuffer(b"".join(removed or []), dtype=np.int64).reshape(-1, 2)
                    ranges = _merged(*ranges.T) if len(ranges) else ranges
                    edges = [0, *ranges.ravel().tolist(), len(text)]
                    spans.append(ranges.tolist())
                    kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                    names=["id", "removed", "kept"])

    return with_repeats(rows).mapInArrow(cut, schema_)


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that earlier documents hold."""
    found = without_passages(documents(spark, tables_dir))
    gone = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x[1] - x[0])
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("kept") + gone).alias("n_bytes"),
                        gone.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
