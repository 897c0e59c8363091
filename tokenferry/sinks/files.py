"""File writers: CSV, JSON lines and text parts, backups, and splitting a table
into numbered parts.

Writes go straight from the tasks that compute the rows; nothing passes the
driver.  Splitting by a line cap uses ``maxRecordsPerFile``, which needs
neither a count nor a shuffle.  Splitting into a fixed number of files is a
round-robin repartition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import delimited_line
from ..session import shared_root

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = ("csv", "json", "txt")


class UnsupportedOutput(ValueError):
    """An output format with no writer."""


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    df.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    df.write.mode(mode).options(**options).json(path)


def write_text(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a single string column as lines; no header is written."""
    if len(df.columns) != 1:
        raise ValueError("text output takes exactly one string column; use delimited lines first")
    df.write.mode(mode).options(**options).text(path)


def write_format(df: DataFrame, path: str, fmt: str, delimiter: str = ",", mode: str = "overwrite", **options) -> None:
    """Write ``df`` in a delivery format: ``csv`` (header in every part),
    ``json`` (JSON lines) or ``txt`` (delimited lines, unquoted, no header)."""
    fmt = (fmt or "").lower()
    if fmt == "csv":
        write_csv(df, path, mode, **options)
    elif fmt == "json":
        write_json(df, path, mode, **options)
    elif fmt == "txt":
        line = delimited_line([F.col(f"`{c}`") for c in df.columns], delimiter)
        write_text(df.select(line.alias("value")), path, mode, **options)
    else:
        raise UnsupportedOutput(f"no writer for output format {fmt!r}; expected one of {FORMATS}")


def write_backup(df: DataFrame, path: str) -> str:
    """Save outgoing rows as CSV with a header in a run's backup folder.

    Every partition is kept: the backup is a folder of CSV parts, each with the
    header, so restoring reads the folder back whole.  An existing backup at
    the same path is never replaced: the write fails instead.
    """
    write_csv(df, path, "errorifexists")
    return path


def split_by_file_count(
    df: DataFrame, path: str, files: int, fmt: str = "csv", delimiter: str = ",", mode: str = "overwrite"
) -> None:
    """Spread rows round-robin over ``files`` output files in no set order.
    Partitions that receive no row write no data rows."""
    if files < 1:
        raise ValueError("the file count must be at least 1")
    write_format(df.repartition(files), path, fmt, delimiter, mode)


def split_by_max_lines(
    df: DataFrame, path: str, max_lines: int, fmt: str = "json", delimiter: str = ",", mode: str = "overwrite"
) -> None:
    """Write files of at most ``max_lines`` records each.  Every task rolls to
    a new file at the cap, so the file count may exceed the minimum."""
    if max_lines < 1:
        raise ValueError("the line cap must be at least 1")
    write_format(df, path, fmt, delimiter, mode, maxRecordsPerFile=str(max_lines))


@dataclass(frozen=True)
class PartNames:
    """How split parts are named: ``<prefix>_<index>_<run id>.<extension>``."""

    prefix: str
    run_id: int
    extension: str

    def name(self, index: F.Column) -> F.Column:
        return F.format_string(f"{self.prefix}_%d_{self.run_id}.{self.extension}", index)


def written_parts(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """One row per non-empty data file under ``path``: ``path`` and
    ``bytes``.  (Spark writes one empty file for an empty result.)

    The listing uses the binary-file source without its content column, so no
    file is opened.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}").load(path)
    return files.where(F.col("length") > 0).select(F.col("path"), F.col("length").alias("bytes"))


def record_counts(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Records per written file, counted from the files themselves."""
    fmt = fmt.lower()
    if fmt == "csv":
        from ..sources.files import read_csv

        df = read_csv(spark, path)
    elif fmt == "json":
        df = spark.read.text(path)
    elif fmt == "txt":
        raise ValueError("text parts hold unquoted lines; count records before writing")
    else:
        raise UnsupportedOutput(fmt)
    return df.select(F.col("_metadata.file_path").alias("path")).groupBy("path").agg(
        F.count("*").alias("records")
    )


def dense_index(df: DataFrame, order_by: str, name: str = "index") -> DataFrame:
    """Add ``name``: 0..n-1 without gaps in ``order_by`` order, computed
    without gathering rows into one task.

    Rows are range-partitioned and sorted by ``order_by``; each row's position
    inside its partition comes from ``monotonically_increasing_id`` (its low
    33 bits), and a small table of per-partition counts, one row per
    partition, turns those positions into global ones.  The ranged frame is
    checkpointed first so both passes see the same partition assignment.
    """
    spark = df.sparkSession
    ranged = (
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    shared_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, not the data.
    indexed = ranged.join(F.broadcast(offsets), "_part")
    return indexed.withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int")).drop("_part", "_pos", "_offset")


def number_parts(parts: DataFrame, names: PartNames, order_by: str = "path") -> DataFrame:
    """Give each file an index 0..n-1 without gaps, in staging-path order
    (which makes names repeatable), and its final name."""
    indexed = dense_index(parts, order_by, "part_index")
    return indexed.withColumn("file_name", names.name(F.col("part_index")))
