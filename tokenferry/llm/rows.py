"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenferry.session import new_work_dir

SLICE_ROWS = 256
#: Tables of keys or short rows are sent to every task up to this many rows;
#: beyond it they are joined by exchange.
BROADCAST_ROWS = 100_000


def named(column: str) -> Column:
    """A column by its literal name, also when the name holds a dot."""
    return F.col("`" + column.replace("`", "``") + "`")


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and UTF-8 ``text``
    bytes; a null text becomes an empty one."""
    text = F.coalesce(named(text_col).cast("binary"), F.lit(b""))
    return docs.select(named(id_col).cast("long").alias("doc_id"), text.alias("text"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Short slices of Arrow batches, so that what a task derives from a batch
    stays small however long its texts are."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps reuse
    it, and a lost executor costs a read instead of a recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """One key for each pair of id and text, null ids included; copies of a row
    share it, and a null text counts as an empty one."""
    text = F.coalesce(named(text_col).cast("binary"), F.lit(b""))
    return F.struct(F.coalesce(named(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("t"))
