"""Pack tokenised documents into training sequences of a fixed length with little left over.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are dealt out evenly
into large groups, and each group is packed by the sum-of-squares rule: a piece goes where the squared
numbers of open sequences per remaining gap become smallest, which keeps gaps of every size in supply.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import LOWER_CASE, checkpointed, documents, map_texts
from spanfold.session import ship_package

#: Tokens in a full sequence.
SEQUENCE_TOKENS = 2048
#: Sequences that one task packs together; each such group leaves a few part-filled ones.
GROUP_SEQUENCES = 20_000
#: Distinct words whose tokens a task remembers at most.
REMEMBERED_WORDS = 500_000


_MARKS, _LETTERS, _BLANKS = (np.isin(np.arange(256), list(x)) for x in (
    b".,", b"abcdefghijklmnopqrstuvwxyz", b" \t\n\v\f\r"))


def _plain_words(text: bytes) -> list[bytes]:
    """Words of text as a lower-casing tokenizer sees them: full stops and commas after a word stand alone."""
    if b"<|" in text:  # may be a special token, which is told by its exact spelling
        return text.split()
    codes = np.frombuffer(text.translate(LOWER_CASE), dtype=np.uint8)
    ends = np.flatnonzero(_MARKS[codes[1:-1]] & _LETTERS[codes[:-2]] & _BLANKS[codes[2:]]) + 1
    return np.insert(codes, ends, 0x20).tobytes().split()


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[bytes | None], np.ndarray]:
    """Token ids of a text, for a tokenizer that lower-cases, splits at white space and drops it.

    No token spans white space in such a tokenizer, so the first REMEMBERED_WORDS distinct words that a
    worker meets, the frequent ones among them, are encoded once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, bytes] = {}

    def encode(text: bytes | None) -> np.ndarray:
        words = _plain_words(text or b"")
        new = list(set(words).difference(known))
        fresh: dict[bytes, bytes] = {}
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            made = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            fresh.update((w, np.array(e.ids, dtype="<u4").tobytes()) for w, e in zip(part, made, strict=True))
        ids = b"".join([known[w] if w in known else fresh[w] for w in words])
        if len(known) < REMEMBERED_WORDS:
            known.update(fresh)
        return np.frombuffer(ids, dtype="<u4")

    return encode


def token_pieces(docs: DataFrame, key: Column, text: Column, tokenizer_path: str, length: int = SEQUENCE_TOKENS,
                 end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The pieces of each row of docs: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, ``ids``.

    A document is its tokens and then ``end_id``; a null or empty text is that one token alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())
    piece = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("length", T.LongType()),
                          T.StructField("ids_crc32", T.LongType()),
                          *([T.StructField("ids", T.ArrayType(T.LongType()))] if with_ids else [])])

    def open_task():
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's core is its share
        encode = word_encoder(held.value)

        def cut(text):
            ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
            parts = [ids[i:i + length] for i in range(0, len(ids), length)]
            return [{"piece": i, "length": len(x), "ids_crc32": zlib.crc32(x.tobytes())}
                    | ({"ids": x.tolist()} if with_ids else {}) for i, x in enumerate(parts)]

        return lambda texts: [[cut(t) for t in texts]]

    cut = map_texts(docs, key, text, [T.StructField("pieces", T.ArrayType(piece))], open_task)
    return cut.select("key", F.explode("pieces").alias("p")).select(
        "key", "p.piece", (F.col("p.piece").cast("bigint") * length).alias("start"), "p.length", "p.ids_crc32",
        *(["p.ids"] if with_ids else []))


def sum_of_squares(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    With N(g) open sequences of gap g, filling a gap g with a piece of size s changes the sum of
    N(g)^2 by 2 * (N(g - s) - N(g) + 1), and opening a sequence changes it by 2 * N(length - s) + 1.
    Full sequences count as no gap. Of equal changes the smallest gap is filled.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    count = np.zeros(length + 1, dtype=np.int64)
    where, offset = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    made = 0
    for i, size in enumerate(sizes.tolist()):
        after = count[:length + 1 - size]  # N(g - s) for g = s .. length
        change = 2 * (after - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        k = int(change.argmin())
        fresh = 2 * int(count[length - size]) + 1 if size < length else 0
        if change[k] <= fresh:
            gap = k + size
            bin_id = open_by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, bin_id = length, made
            made += 1
        where[i], offset[i] = bin_id, length - gap
        if gap > size:
            open_by_gap[gap - size].append(bin_id)
            count[gap - size] += 1
    return where, offset


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """pieces with the ``sequence_id`` and ``offset`` each is placed at; every row is placed once.

    Pieces are dealt out by row, not by key, so repeated rows and hot keys spread evenly.
    """
    ship_package(pieces.sparkSession)
    pieces = checkpointed(pieces)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (length * group_sequences)))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        sizes = table["length"].to_numpy()
        order = np.lexsort((table["ids_crc32"].to_numpy(), -sizes))
        where, offset = np.empty_like(sizes), np.empty_like(sizes)
        where[order], offset[order] = sum_of_squares(sizes[order], length)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(where + first)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(groups).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each row of docs stands in sequences of 2048 tokens.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names. An empty table
    gives no sequences.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, docs[id_col], docs[text_col], path)).withColumnRenamed("key", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(documents(spark, tables_dir))
