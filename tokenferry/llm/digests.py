"""Document fingerprints: quartile digests of hashed byte triplets.

The bytes of a text are read in a sliding window; triplets from it are hashed
into 128 buckets.  The digest holds, per bucket, the quarter of all buckets its
count falls in (two bits), and the text's length on a logarithmic scale.  Two
digests are compared by how far their quarters and lengths lie apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.llm.rows import id_and_bytes, read, slices

BUCKETS = 128
#: Places in the window, after its first byte, that form triplets with it.
TRIPLETS = ((1, 2), (1, 3), (2, 4))
_STEP = 1 << 20
#: A difference of this much or more is a likeness of zero: what unrelated
#: texts, whose quarters are independent, differ by on average.
UNRELATED = 1.625 * BUCKETS
_APART = np.array([0, 1, 2, 6])


def digest(text: bytes) -> bytes:
    """One length byte and 32 bytes of quarters; equal texts have equal digests,
    and an empty text has zeros throughout."""
    if not text:
        return bytes(1 + BUCKETS // 4)
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(bytes(4) + text, np.uint8)
    for at in range(0, len(text), _STEP):
        part = data[at : at + _STEP + 4].astype(np.uint32)
        n = len(part) - 4
        for salt, (b, c) in enumerate(TRIPLETS):
            mixed = (part[4:] | part[4 - b : n + 4 - b] << 8 | part[4 - c : n + 4 - c] << 16) + np.uint32(salt << 24)
            mixed *= np.uint32(0x9E3779B1)
            mixed ^= mixed >> 15
            mixed *= np.uint32(0x85EBCA77)
            counts += np.bincount(mixed >> 25, minlength=BUCKETS)
    quarters = np.searchsorted(np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]], counts)
    packed = (quarters.reshape(-1, 4) << np.array([0, 2, 4, 6])).sum(axis=1).astype(np.uint8)
    return bytes([min(255, 1 + int(8 * np.log2(len(text))))]) + packed.tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, falling to 0 for those of unrelated texts."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(d, np.uint8)[1:, None] >> np.array([0, 2, 4, 6]) & 3 for d in (a, b))
    apart = _APART[np.abs(x.astype(np.int64) - y)].sum() + max(0, abs(a[0] - b[0]) - 1)
    return max(0.0, 1 - apart / UNRELATED)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as ``doc_id`` and ``text`` in stretches of ascending ids; each
    stretch ends with a row marked ``borrowed``, the first of the next one (the
    very first row for the last), so that a task sees every row's successor.

    The stretches begin at ids taken from the data, so no stretch is empty and
    the texts are exchanged once.
    """
    rows = id_and_bytes(docs, id_col, text_col).withColumn("at", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx("at", [i / parts for i in range(parts)], 100 * parts)
    found = rows.agg(F.min("at").alias("low"), cuts.alias("cuts")).first()
    begins = np.array(sorted({found.low, *found.cuts}) if found.cuts else [0], np.int64)

    @F.pandas_udf("int")
    def stretch(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(begins, at, side="right") - 1)

    @F.pandas_udf("boolean")
    def leads(at: pd.Series) -> pd.Series:
        return at.isin(begins)

    before = F.pmod(F.col("stretch") - 1, F.lit(len(begins)))
    own, lent = F.struct(F.col("stretch").alias("s"), F.lit(False).alias("borrowed")), F.struct(before.alias("s"), F.lit(True).alias("borrowed"))
    placed = rows.withColumns({"stretch": stretch("at"), "leads": leads("at")})
    placed = placed.select("doc_id", "text", "at", F.explode(F.when(F.col("leads"), F.array(own, lent)).otherwise(F.array(own))).alias("to"))
    placed = placed.select("doc_id", "text", "at", "to.*").repartition(parts, "s")
    return placed.sortWithinPartitions("s", "borrowed", "at", F.xxhash64("text")).select("doc_id", "text", "s", "borrowed")


SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest each text, the text with its second half replaced by the beginning
    of the next document, and how near that edit and the next document are.

    A null text is an empty one.  A null id comes before all others; of rows
    with one id, the order follows a hash of their texts.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

    def compared(doc_id: int | None, text: str, own: bytes, after: str, after_digest: bytes) -> tuple:
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[:half]).encode()
        changed = digest(edited)
        return doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.hex(), changed.hex(), likeness(own, changed), likeness(own, after_digest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for part in slices(batches):
            out = []
            for doc_id, raw, at, borrowed in zip(*(c.to_pylist() for c in part.columns), strict=True):
                text, own = raw.decode(), None
                if last and last[0] == at:
                    own = digest(raw)
                    out.append(compared(*last[1:], text, own))
                last = None if borrowed else (at, doc_id, text, own or digest(raw))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * len(types), types, strict=True)], names)

    return with_next(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def document_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all documents and of their edited texts."""
    return compare_with_next(read(spark, sf_dir, "documents"))
