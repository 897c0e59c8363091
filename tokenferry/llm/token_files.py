"""Token-id files in a word-aligned coding, written in document order.

Ids are packed as many to a 64-bit word as their widths allow.  The top four
bits of a word select how many ids it holds and how wide each is; selector 0
marks an id too wide for any word, whose value stands in a table of escapes.
Words never span two blocks of ``BLOCK`` ids, and a page keeps the word offset
of each block, so a reader decodes whole pages with array operations and can
start at any block.

A page is one row of a Parquet dataset, which gives the files atomic writes on
any storage and keeps a retried task from leaving a second copy.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tokenferry.llm.rows import id_and_bytes, read, slices
from tokenferry.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK = 4096
PAGE_IDS = 1 << 18
CACHED_CHUNKS = 1_000_000

#: Ids per word and bits per id, for selectors 1 to 14.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_TOO_WIDE, _PAD = len(BITS), 99

PAGE_SCHEMA = "shard int, page long, start long, n_ids long, doc_ids array<long>, lengths array<long>, words binary, blocks array<int>, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the word offset of each block, and escaped ids of unsigned ids."""
    ids = ids.astype(np.uint64)
    n, n_blocks = len(ids), -(-len(ids) // BLOCK)
    need = np.full((n_blocks, BLOCK + COUNTS[0]), _PAD, np.uint8)
    flat = np.full(n_blocks * BLOCK, _PAD, np.uint8)
    flat[:n] = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), ids, side="right")
    need[:, :BLOCK] = flat.reshape(n_blocks, BLOCK)
    take, widest, span = np.ones((n_blocks, BLOCK), np.int64), need, 1
    for kind in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[kind])
        step = count - span
        widest, span = np.maximum(widest[:, : widest.shape[1] - step], widest[:, step:]), count
        fits = widest[:, :BLOCK] <= kind
        if fits.any():
            take[fits] = count
    following = (np.arange(n_blocks * BLOCK) + take.ravel()).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    begins = np.array(starts, np.int64)
    counts = take.ravel()[begins]
    words, wide = np.zeros(len(begins), np.uint64), flat[begins] == _TOO_WIDE
    for kind, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist(), strict=True)):
        own = np.flatnonzero((counts == count) & ~wide)
        if len(own):
            shifts = (np.arange(count) * bits).astype(np.uint64)
            values = ids[begins[own][:, None] + np.arange(count)] << shifts
            words[own] = np.bitwise_or.reduce(values, axis=1) | np.uint64((kind + 1) << 60)
    words[wide] = np.arange(wide.sum(), dtype=np.uint64)
    return words, np.searchsorted(begins, np.arange(n_blocks) * BLOCK).astype(np.int32), ids[begins[wide]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of whole words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.concatenate([[1], COUNTS])[selectors]
    ends = np.cumsum(counts)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors).tolist():
        own = np.flatnonzero(selectors == selector)
        begin = (ends - counts)[own]
        if selector == 0:
            out[begin] = escapes[words[own].astype(np.int64)]
            continue
        count, bits = int(COUNTS[selector - 1]), int(BITS[selector - 1])
        shifts = (np.arange(count) * bits).astype(np.uint64)
        out[begin[:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    return out


class ChunkIds(dict[bytes, bytes]):
    """Ids, as 32-bit integers, of the chunks that ASCII white space separates,
    filled as chunks are looked up.  The tokenizer drops white space, so no
    token spans two chunks, nor a letter or digit and a comma or full stop that
    ends the chunk."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, chunk: bytes) -> bytes:
        if chunk[-1:] in (b".", b",") and chunk[-2:-1].isalnum():
            found = self[chunk[:-1]] + self[chunk[-1:]]
        else:
            found = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()
        self[chunk] = found
        return found

    def encode(self, text: bytes) -> bytes:
        if len(self) > CACHED_CHUNKS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    return ChunkIds(tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text and write its ids, closed by ``end_id``, to a new
    folder in ascending id order.

    A null or empty text has the end id alone.  Null ids come first; rows with
    equal ids stand side by side, ordered by a hash of their text.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def page(number: int, start: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(ids), np.uint32)
        words, blocks, escapes = pack(flat)
        values = [TaskContext.get().partitionId(), number, start, len(flat), doc_ids, [len(x) // 4 for x in ids], words.tobytes(), blocks.tolist(), escapes.tobytes()]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], [c.split()[0] for c in PAGE_SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_ids(tokenizer_file).encode
        number = start = size = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        for part in slices(batches):
            doc_ids += part.column(0).to_pylist()
            new = [encode(t) + end for t in part.column(1).to_pylist()]
            ids += new
            size += sum(map(len, new)) // 4
            if size >= PAGE_IDS:
                yield page(number, start, doc_ids, ids)
                number, start, size, doc_ids, ids = number + 1, start + size, 0, [], []
        if ids:
            yield page(number, start, doc_ids, ids)

    rows = id_and_bytes(docs, id_col, text_col)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, PAGE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (32-bit little-endian integers) of each document in the files."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = pages.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per file
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("files_before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in slices(batches, 1):
            start, doc_ids, lengths, words, escapes = (c.to_pylist()[0] for c in row.columns)
            ids = unpack(np.frombuffer(words, np.uint64), np.frombuffer(escapes, np.uint64)).astype("<u4")
            ends = np.cumsum(lengths)
            texts = [ids[b - n : b].tobytes() for b, n in zip(ends.tolist(), lengths, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"])

    located = pages.join(offsets, "shard").select((F.col("start") + F.col("files_before")).alias("start"), "doc_ids", "lengths", "words", "escapes")
    return located.mapInArrow(run, "doc_id long, start long, ids binary")


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and describe each from what the files
    give back: its place, its length and a checksum of its ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read(spark, sf_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
