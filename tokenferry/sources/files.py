"""File readers for landed inputs: CSV, JSON lines, text, and dispatch by
extension.

CSV is read with a header, every column as text (no inference), multi-line
records and RFC 4180 quote doubling.  An unquoted empty field reads as NULL and
a quoted empty field as the empty string, so both survive a round trip through
:func:`tokenferry.sinks.files.write_csv`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A field equal to this never occurs in text data; unquoted empty fields are
# mapped to it by the parser and so come back as NULL.
_NULL_MARK = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": _NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Files are read by position, so one whose header differs must fail the read.
    "enforceSchema": "false",
}

JSON_READ_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}

CORRUPT_COLUMN = "corrupt_record"

PERSON_JSON_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("identification_card", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("bank", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField(
            "contact",
            T.StructType([T.StructField("phone", T.StringType()), T.StructField("email", T.StringType())]),
        ),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

READERS = {"csv": "csv", "json": "json", "txt": "text", "zip": "zip"}

# The UTF-8 byte-order mark, U+FEFF.
BYTE_ORDER_MARK = "\ufeff"


class UnsupportedInput(ValueError):
    """A landed file whose extension has no reader."""

    def __init__(self, path: str, code: str):
        super().__init__(f"{code}: {path}")
        self.code = code


def read_csv(spark: SparkSession, path, **options) -> DataFrame:
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(path)


def read_json(spark: SparkSession, path, schema: T.StructType | None = None, **options) -> DataFrame:
    reader = spark.read.options(**{**JSON_READ_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path, **options) -> DataFrame:
    return spark.read.options(**options).text(path)


def reader_for(path: str) -> str:
    """Reader name for a path from its last extension, ignoring case."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    ext = base.rsplit(".", 1)[-1].lower() if "." in base else ""
    if ext in READERS:
        return READERS[ext]
    raise UnsupportedInput(path, "tar_unsupported" if ext == "tar" else "unknown_extension")


def read_auto(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed file or folder with the reader its extension names."""
    kind = reader_for(path)
    if kind == "csv":
        return read_csv(spark, path)
    if kind == "json":
        return read_json(spark, path)
    if kind == "text":
        return read_text(spark, path)
    from .archives import read_zip_csv

    return read_zip_csv(spark, path)


def infer_schema(spark: SparkSession, lines: DataFrame) -> T.StructType:
    """Merged JSON schema of a column of JSON lines, inferred by Spark's own
    distributed inference (per-partition schemas merged on the driver, so the
    driver only sees one schema per partition)."""
    jvm = spark._jvm
    reader = spark._jsparkSession.read()
    for k, v in JSON_READ_OPTIONS.items():
        reader = reader.option(k, v)
    strings = getattr(lines.select(F.col("value").cast("string"))._jdf, "as")(jvm.org.apache.spark.sql.Encoders.STRING())
    return T.StructType.fromJson(json.loads(reader.json(strings).schema().json()))


def has_text() -> Column:
    """True for a line that isn't blank."""
    return F.trim(F.col("value"), F.lit(" \t\r\n\f\u000b")) != ""


def not_one_object() -> Column:
    """True for a parsed line that holds anything beside one object.  The parser
    stops after the first object, so the line is read again as a list's content,
    whose items are kept as text: one object gives one item."""
    items = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(T.StringType()), dict(JSON_READ_OPTIONS))
    return ~(F.col("value").rlike(r"(?s)^\s*\{.*\}\s*$") & F.coalesce(F.size(items) == 1, F.lit(False)))


def parse_json_lines(lines: DataFrame, schema: T.StructType = PERSON_JSON_SCHEMA) -> DataFrame:
    """Parse a ``value`` column of JSON lines with ``schema`` into ``_parsed``.
    Lines that are not one JSON object keep their text in ``corrupt_record``.

    The parse sits behind a one-row generator, so filters on the parsed
    struct are not inlined below it and each line is parsed exactly once.
    """
    opts = {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = F.struct(F.from_json("value", schema, opts).alias("_parsed"))
    return lines.select("*", F.inline(F.array(parsed)))


def read_text_lines(spark: SparkSession, path, **options) -> DataFrame:
    """Lines of text files with their position: ``path``, ``line_no`` from 1,
    ``value``, where the lines are the file's text split at every line feed
    (so a file ending in a line feed ends with an empty line, and a carriage
    return stays part of its line).

    Files are read in splits like any text input, so no file has to fit in
    one task.  A row's position inside its split comes from
    ``monotonically_increasing_id`` (split planning is deterministic, so both
    passes over the files number rows alike); per-split line counts, one row
    per split, turn it into a position in the file.  Two things a line reader
    drops are recovered from byte counts: a leading UTF-8 byte-order mark
    (kept on the first line) and an empty final line.
    """
    lines = (
        spark.read.options(**options)
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_id"),
            "value",
        )
    )
    splits = lines.groupBy("path", "_split").agg(
        F.min("_id").alias("_first"),
        F.count("*").alias("_n"),
        F.sum(F.octet_length("value")).alias("_bytes"),
        F.first("_size").alias("_size"),
    )
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path",
        "_split",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    numbered = lines.join(offsets, ["path", "_split"]).select(
        "path",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "value",
    )
    files = splits.groupBy("path").agg(
        F.sum("_n").alias("n"), F.sum("_bytes").alias("bytes"), F.first("_size").alias("size")
    )
    # Bytes the reader did not return: separators (n - 1), a final line feed
    # (1) and a byte-order mark (3).
    missing = F.col("size") - F.col("bytes") - (F.col("n") - 1)
    bom = missing >= 3
    trailing = (missing % 3) == 1
    marks = files.select("path", "n", bom.alias("bom"), trailing.alias("trailing"))
    fixed = numbered.join(marks.where("bom").select("path", F.lit(True).alias("_bom")), "path", "left")
    fixed = fixed.select(
        "path",
        "line_no",
        F.when(F.col("_bom") & (F.col("line_no") == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value"))
        .otherwise(F.col("value"))
        .alias("value"),
    )
    extra = marks.where("trailing").select("path", (F.col("n") + 1).alias("line_no"), F.lit("").alias("value"))
    return fixed.unionByName(extra)
