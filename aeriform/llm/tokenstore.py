"""Token ids on disk: each document compressed by itself with one shared dictionary.

A store is a folder with two Parquet tables, so that it works on any file
system that Spark reads:

* ``dictionary``: the zstandard dictionary, trained on serialized id arrays
  of a bounded sample, and its SHA-256;
* ``blocks``: binary blocks of documents in ascending id order.

A block starts with a header: the magic ``TIDS``, the bytes of an id (2 or
4), the number of documents and the dictionary's SHA-256.  An index follows
(document ids, whether the id is null, token counts, frame offsets), then
one zstandard frame for each document.  With the index a reader finds and
decompresses a single short document without touching the others.

Null texts are stored as empty ones, null ids come first, and documents of
equal ids are stored next to each other.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from aeriform.llm.common import text_or_empty
from aeriform.llm.tokens import encoder

HEADER = struct.Struct("<4sBI32s")
MAGIC = b"TIDS"
#: A block is closed at so many compressed bytes or documents.
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 4096
BLOCKS = "part int, block long, first_doc long, last_doc long, token_start long, n_tokens long, data binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, tokenizer_json: str, text: str = "text", sample: int = 600, size: int = 1 << 16) -> bytes:
    """A dictionary from the id arrays of about ``sample`` documents; empty if they are too few to train on."""
    rows = docs.count()
    drawn = docs.sample(min(1.0, 1.3 * sample / max(rows, 1)), seed=5).select(text_or_empty(text)).limit(sample).collect()
    width = id_type(tokenizer_json)
    samples = [ids.astype(width).tobytes() for ids in encoder(tokenizer_json).encode([r[0] for r in drawn])]
    try:
        return zstandard.train_dictionary(size, [s for s in samples if s]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def id_type(tokenizer_json: str) -> str:
    """Two bytes hold an id of a vocabulary of up to 65,536 entries."""
    return "<u2" if encoder(tokenizer_json).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def pack_block(dictionary_hash: bytes, width: int, docs: list[tuple[int | None, int, bytes]]) -> bytes:
    """One block from (document id, token count, frame) triples."""
    ids = np.array([d or 0 for d, _, _ in docs], "<i8")
    missing = np.array([d is None for d, _, _ in docs], "u1")
    counts = np.array([n for _, n, _ in docs], "<u8")
    ends = np.cumsum([len(f) for _, _, f in docs]).astype("<u8")
    head = HEADER.pack(MAGIC, width, len(docs), dictionary_hash)
    return b"".join([head, ids.tobytes(), missing.tobytes(), counts.tobytes(), ends.tobytes(), *(f for _, _, f in docs)])


class Block:
    """Reads a block's index at once and its documents one by one."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, self.width, self.n, made_with = HEADER.unpack_from(data)
        if magic != MAGIC or made_with != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token block, or one made with another dictionary")
        at = HEADER.size
        self.ids = np.frombuffer(data, "<i8", self.n, at)
        self.missing = np.frombuffer(data, "u1", self.n, at + 8 * self.n)
        self.counts = np.frombuffer(data, "<u8", self.n, at + 9 * self.n).astype(np.int64)
        ends = np.frombuffer(data, "<u8", self.n, at + 17 * self.n).astype(np.int64)
        self.bounds = np.concatenate([[0], ends]) + at + 25 * self.n
        self.data = memoryview(data)
        self.reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def document(self, k: int) -> np.ndarray:
        """The ids of the block's document ``k``."""
        frame = self.data[self.bounds[k] : self.bounds[k + 1]]
        return np.frombuffer(self.reader.decompress(frame), f"<u{self.width}").astype("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Store the token ids of every whole text, each followed by ``end_id``, in ascending id order."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json, text)
    digest = hashlib.sha256(dictionary).digest()
    spark.createDataFrame([(digest, dictionary)], "sha256 binary, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    width = id_type(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        waiting, size, done, number = [], 0, 0, 0

        def close() -> pa.RecordBatch:
            tokens = sum(n for _, n, _ in waiting)
            known = [d for d, _, _ in waiting if d is not None]
            row = (part, number, min(known, default=None), max(known, default=None), done, tokens, pack_block(digest, int(width[-1]), waiting))
            return pa.RecordBatch.from_pylist([dict(zip(BLOCK_SCHEMA.names, row, strict=True))], schema=BLOCK_SCHEMA)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc, tokens in zip(ids, encoder(tokenizer_json).encode(batch.column(1).to_pylist()), strict=True):
                frame = writer.compress(np.append(tokens, end_id).astype(width).tobytes())
                waiting.append((doc, len(tokens) + 1, frame))
                size += len(frame)
                if size >= BLOCK_BYTES or len(waiting) == BLOCK_DOCS:
                    yield close()
                    done, number, waiting, size = done + sum(n for _, n, _ in waiting), number + 1, [], 0
        if waiting:
            yield close()

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), *((n, pa.int64()) for n in ("block", "first_doc", "last_doc", "token_start", "n_tokens")), ("data", pa.binary())]
)
DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    return bytes(spark.read.schema("sha256 binary, dictionary binary").parquet(f"{path}/dictionary").first()["dictionary"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document: ``doc_id``, ``start`` (ids stored before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    dictionary = read_dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    by_part = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file written
    before = by_part.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["data"], dictionary)
                starts = row["first"] + np.cumsum(block.counts) - block.counts
                ids = pa.array([block.document(k).tobytes() for k in range(block.n)], pa.binary())
                columns = [pa.array(block.ids, mask=block.missing.astype(bool)), pa.array(starts), pa.array(block.counts), ids]
                yield pa.RecordBatch.from_arrays(columns, schema=DOCUMENT_SCHEMA)

    placed = blocks.join(before, "part").select((F.col("before") + F.col("token_start")).alias("first"), "data")
    return placed.mapInArrow(documents, DOCUMENTS)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, from the one frame that holds them; None when it isn't stored."""
    dictionary = read_dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    for row in blocks.where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))).select("data").toLocalIterator():
        block = Block(bytes(row["data"]), dictionary)
        at = np.flatnonzero((block.ids == doc_id) & (block.missing == 0))
        if len(at):
            return block.document(int(at[0]))
    return None
