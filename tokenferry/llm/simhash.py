"""SimHash near-duplicates, found by a grid join over segment bit counts.

A fingerprint is cut into segments, and its bits are counted per segment.  The
Manhattan distance of two such count vectors is never above the number of
differing bits, so texts within two bits lie at most two steps apart on the
grid of count vectors, and then both touch one common grid point within a step
of each.  Every distinct fingerprint is therefore entered at its own point and
at the neighbours one step away; fingerprints that meet in a point are compared
bit by bit.  The work grows with the number of distinct fingerprints: copies
share one, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.components import components
from tokenferry.llm.rows import id_and_bytes, read, row_key, slices, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Segments of two bits: 32 counts from 0 to 2, each in its own two bits.
_SEGMENTS = range(0, 64, 2)
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    votes, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(n, at + (1 << 16))].tolist(), stops[at : at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n).view(np.int64)[0])


def fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``rows`` with ``fp long`` in place of their last column, the bytes of a
    text; a text without words has 0."""
    *others, _ = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            *same, texts = part.columns
            found = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([*same, pa.array(found, pa.int64())], [*others, "fp"])

    return rows.mapInArrow(run, rows.select(*others, F.lit(0).cast("long").alias("fp")).schema)


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in one or two bits."""
    fp = F.col("fp")
    even, odd = fp.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_LOW_BITS))
    counts = even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))
    steps = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("by")), *(F.struct(F.lit(s).alias("at"), F.lit(d).alias("by")) for s in _SEGMENTS for d in (1, -1)))
    count = F.expr("cast(shiftrightunsigned(counts, step.at) & 3 as int)")
    points = (
        prints.select("fp").distinct()
        .select("fp", counts.alias("counts"), F.explode(steps).alias("step"))
        .where((count + F.col("step.by")).between(0, 2))
        .select("fp", F.expr("(counts & ~shiftleft(3L, step.at)) | shiftleft((shiftrightunsigned(counts, step.at) & 3) + step.by, step.at)").alias("point"))
    )
    a, b = points.select("point", F.col("fp").alias("a")), points.select("point", F.col("fp").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    # Spark takes the points to be as few as the fingerprints, and might send them to every task.
    return a.join(b.hint("merge"), (a["point"] == b["point"]) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest id among the
    documents that links of at most two bits reach.

    Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows are copies of each other.  Rows with a null id take part; the
    component's id is null only if all its ids are.
    """
    prints = staged(fingerprints(id_and_bytes(docs, id_col, text_col), shingle_words), "fingerprints")
    joined = components(links(prints)).select(F.col("node").alias("fp"), "component")
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).join(joined, "fp", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fp"))
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(lowest, "component").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest
    id, or without an id if the group has none.  Different texts that share an
    id, or have none, belong to their own groups."""
    rows = id_and_bytes(docs, id_col, text_col)
    prints = staged(fingerprints(rows.select("doc_id", row_key().alias("key"), "text").select(F.isnull("doc_id").alias("unnamed"), "key.*", "text")), "fingerprints")
    joined = components(links(prints)).select(F.col("node").alias("fp"), "component")
    firsts = prints.groupBy("fp").agg(F.min(F.struct("unnamed", "id", "t")).alias("first")).join(joined, "fp", "left")
    first = firsts.groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first"))
    kept = first.select(F.struct("first.id", "first.t").alias("__kept"))
    marked = docs.withColumn("__key", row_key(id_col, text_col))
    return marked.join(kept, F.col("__key") == F.col("__kept"), "left_semi").dropDuplicates(["__key"]).drop("__key")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
