"""Records of CSV files of any size, each file read by many tasks.

A value in quotes may hold line feeds, so a line may begin inside one, and a task
that starts in the middle of a file can't tell from its own lines.  Quotes are
therefore counted per split first: inside a file they come in pairs, so an odd
number before a split means that it begins inside a value.  A second pass puts
lines together to records; the few records that go on over the edge of a split
are joined afterwards.

Files are UTF-8 with line feeds (also after carriage returns) between records,
and quotes in quoted values are doubled.  A single quote in a value without
quotes isn't told apart from one that opens a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir
from ..tables import BROADCAST_FILES
from .files import CSV_READ_OPTIONS, read_csv

#: Records leave a task in batches of about this many bytes.
BATCH_BYTES = 1 << 23

_PARTS = "split_id long, place long, byte_start long, byte_length long, begins boolean, ends boolean, record binary"


def _lines(spark: SparkSession, path) -> DataFrame:
    file, split = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path).select(
        F.xxhash64(file, split).alias("split_id"), file.alias("file"), split.alias("split"), F.col("_metadata.file_size").alias("size"), "value", (quotes % 2 == 1).alias("odd")
    )


def _splits(lines: DataFrame, folder: str) -> DataFrame:
    """One row per split: its file, where its first line begins, and whether that
    is inside a quoted value."""
    sums = lines.groupBy("split_id", "file", "split", "size").agg(F.sum(F.octet_length("value") + 1).alias("bytes"), F.count_if("odd").alias("odd"))
    by_file = Window.partitionBy("file")
    earlier = by_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte-order mark of three bytes, and counts a last line feed that may be missing.
    mark = F.when(F.col("size") - F.sum("bytes").over(by_file) >= 2, 3).otherwise(0)
    first = F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + mark
    inside = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1
    sums.select("split_id", "file", "split", "size", first.alias("first_byte"), inside.alias("inside")).write.parquet(folder)
    found = lines.sparkSession.read.parquet(folder)
    return F.broadcast(found) if found.count() <= BROADCAST_FILES else found


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each split, in order, as records or parts of them."""
    names = [c.split()[0] for c in _PARTS.split(", ")]
    rows: list[tuple] = []
    waiting: list[bytes] = []
    split, place, at, start, inside, begins, size = None, 0, 0, 0, False, True, 0

    def batch() -> pa.RecordBatch:
        types = (pa.int64(),) * 4 + (pa.bool_(),) * 2 + (pa.binary(),)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for lines in batches:
        for split_id, first_byte, within, odd, value in zip(*(c.to_pylist() for c in lines.columns), strict=True):
            if split_id != split:
                if waiting:
                    rows.append((split, place, start, at - start, begins, False, b"\n".join(waiting)))
                split, place, at, start, inside, begins, waiting = split_id, 0, first_byte, first_byte, within, not within, []
            waiting.append(value)
            at += len(value) + 1
            inside ^= odd
            if not inside:
                if waiting not in ([b""], [b"\r"]):
                    rows.append((split, place, start, at - start, begins, True, b"\n".join(waiting)))
                    size, place = size + at - start, place + begins
                start, begins, waiting = at, True, []
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
    if waiting:
        rows.append((split, place, start, at - start, begins, False, b"\n".join(waiting)))
    if rows:
        yield batch()


def csv_records(spark: SparkSession, path) -> DataFrame:
    """Records of the CSV files at ``path``, headers included, as they stand in the
    file: ``file``, ``split`` and ``place`` (the split a record begins in and its
    number there, from 0), ``byte_start``, ``byte_length`` with the line feed, and
    the text ``record``.  Blank lines are no records."""
    lines = _lines(spark, path)
    splits = _splits(lines, new_work_dir(spark, "csv-splits"))
    with_state = lines.join(splits.select("split_id", "first_byte", "inside"), "split_id")
    parts = with_state.select("split_id", "first_byte", "inside", "odd", F.col("value").cast("binary")).mapInArrow(_assembled, _PARTS)
    parts = parts.join(splits.select("split_id", "file", "split", "size"), "split_id")
    columns = ["file", "split", "size", "place", "byte_start", "byte_length", "record"]
    whole = parts.where("begins and ends").select(*columns)
    # At most two parts per split; each that begins a record opens a group.
    group = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("byte_start"))
    piece = F.struct("byte_start", "split", "place", F.col("record").cast("string").alias("record"))
    joined = parts.where("not (begins and ends)").withColumn("group", group).groupBy("file", "size", "group").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"), F.sum("byte_length").alias("byte_length")
    )
    first = F.col("pieces")[0]
    text = F.array_join("pieces.record", "\n").cast("binary").alias("record")
    edges = joined.select("file", first["split"].alias("split"), "size", first["place"].alias("place"), first["byte_start"].alias("byte_start"), "byte_length", text)
    length = F.least("byte_length", F.col("size") - F.col("byte_start")).alias("byte_length")
    return whole.unionByName(edges).select("file", "split", "place", "byte_start", length, F.col("record").cast("string").alias("record"))


def parsed_record(record: Column, columns: list[str]) -> Column:
    """A record's values as a struct of text columns; an empty field is NULL, one
    of two quotes is an empty text."""
    fields = ", ".join("`" + c.replace("`", "``") + "` string" for c in columns)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema", "enforceSchema")}
    return F.from_csv(F.regexp_replace(record, "\r$", ""), fields, options)


def read_csv_records(spark: SparkSession, path, *places: str) -> DataFrame:
    """Like :func:`~tokenferry.sources.files.read_csv`, but each file is read by as
    many tasks as it has splits.  ``places`` names columns of :func:`csv_records`
    to put in front.  All files must have the first one's header, without a name
    in it twice; another one fails the read."""
    names = read_csv(spark, path, recursiveFileLookup="true").columns
    records = csv_records(spark, path)
    is_header = (F.col("split") == 0) & (F.col("place") == 0)
    rows = records.select(*places, "file", is_header.alias("is_header"), F.inline(F.array(F.struct(parsed_record(F.col("record"), names).alias("_values")))))
    values = F.array(*[F.col("_values")[n] for n in names])
    other = F.raise_error(F.concat(F.lit("another header in "), F.col("file"))).cast("boolean")
    keep = F.when(~F.col("is_header"), True).when(values == F.array(*map(F.lit, names)), False).otherwise(other)
    return rows.where(keep).select(*places, *[F.col("_values")[n].alias(n) for n in names])


def index_records(spark: SparkSession, path, columns: dict[str, T.DataType | str]) -> DataFrame:
    """Where each record after the header stands in its CSV file: ``file``,
    ``record_no`` from 1, ``byte_start``, ``byte_length``, and some of its
    ``columns`` cast to the types given.  A reader can go on from any
    ``byte_start``, and the bytes of a record alone give its values."""
    rows = read_csv_records(spark, path, "file", "split", "place", "byte_start", "byte_length")
    rows = rows.select("file", "split", "place", "byte_start", "byte_length", *[F.col(f"`{c}`").cast(t).alias(c) for c, t in columns.items()])
    folder = new_work_dir(spark, "csv-index")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    counts = rows.groupBy("file", "split").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("file", "split").orderBy("place"))
    return rows.withColumn("here", here).join(before, ["file", "split"]).select("file", (F.col("here") + F.col("before")).alias("record_no"), "byte_start", "byte_length", *columns)
