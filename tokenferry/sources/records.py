"""Records of a landed input of any format, ready for delivery.

Nested JSON fields are delivered as the text they came in, which every sink
takes.  Each record keeps the file, the split and the order it was read in, so
that a run can say where a row that it set aside came from.  A line that can't be
read is such a row too: it has no values, so nothing of it is ever delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import last_extension
from .archives import UNPARSED, member_lines, member_rows, zip_members
from .csv_records import read_csv_records
from .files import JSON_READ_OPTIONS, UnsupportedInput, has_text, infer_schema, not_one_object, read_text, reader_for

PLACE = ("_source_file", "_source_split", "_source_order")


def _placed(rows: DataFrame, columns: list[Column], file: Column, split: Column) -> DataFrame:
    values = [file, split.cast("long"), F.monotonically_increasing_id()]
    return rows.select(*[v.alias(name) for v, name in zip(values, PLACE)], *columns)


def _quoted(names: list[str]) -> list[Column]:
    return [F.col("`" + n.replace("`", "``") + "`") for n in names]


def json_fields(lines: DataFrame) -> DataFrame:
    """The fields of JSON lines in place of their ``value``, and whether a line is
    not one object and so has none.  Types are inferred from the other lines;
    lists and objects stay text."""
    others = _quoted([c for c in lines.columns if c != "value"])
    as_map = F.from_json("value", "map<string,string>", dict(JSON_READ_OPTIONS))
    lines = lines.select(*others, "value", (as_map.isNull() | not_one_object()).alias(UNPARSED))
    nested = (T.StructType, T.ArrayType, T.MapType)
    fields = [T.StructField(f.name, T.StringType() if isinstance(f.dataType, nested) else f.dataType) for f in infer_schema(lines.sparkSession, lines.where(~F.col(UNPARSED))).fields]
    if not fields:
        return lines.drop("value")
    value = F.when(~F.col(UNPARSED), F.col("value"))
    return lines.select(*others, UNPARSED, F.inline(F.array(F.from_json(value, T.StructType(fields), dict(JSON_READ_OPTIONS)))))


def read_records(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Records of the file or folder at ``path`` with the columns of ``PLACE``.
    Archives may mix CSV, JSON and text members; any other member is refused.
    Their text members are whole lines in ``value``, or with a ``delimiter``
    fields by the names in each member's first line."""
    kind = reader_for(path)
    if kind == "zip":
        return _member_records(spark, path, delimiter)
    if kind == "csv":
        rows = read_csv_records(spark, path, "file", "split", "place")
        return rows.toDF(*PLACE, *rows.columns[3:])
    lines = read_text(spark, path)
    if kind == "json":
        lines = lines.where(has_text())
    lines = _placed(lines, [F.col("value")], F.col("_metadata.file_path"), F.col("_metadata.file_block_start"))
    return json_fields(lines) if kind == "json" else lines


def placed_members(rows: DataFrame) -> DataFrame:
    """Rows of archive members with the columns of ``PLACE`` for their origin."""
    others = [c for c in rows.columns if c not in ("archive", "member", "line_no")]
    return _placed(rows, _quoted(others), F.concat_ws("/", "archive", "member"), F.lit(0))


def _member_records(spark: SparkSession, path: str, delimiter: str | None) -> DataFrame:
    members = zip_members(spark, path)
    found = members.groupBy(last_extension("member").alias("kind")).agg(F.min("member").alias("name"))
    kinds = {r["kind"]: r["name"] for r in found.collect()}
    unknown = sorted(kinds.keys() - {"csv", "json", "txt", "zip"})
    if unknown or not kinds:
        raise UnsupportedInput(f"{path}/{kinds[unknown[0]]}" if unknown else path, "unknown_extension")
    parts = []
    if "csv" in kinds:
        parts.append(member_rows(members, [".csv"]))
    if "json" in kinds:
        parts.append(member_lines(members, [".json"]).where(has_text()))
    if "txt" in kinds:
        parts.append(member_rows(members, [".txt"], delimiter=delimiter) if delimiter else member_lines(members, [".txt"]))
    placed = [placed_members(p) for p in parts]
    if "json" in kinds:
        at = int("csv" in kinds)
        placed[at] = json_fields(placed[at])
    # Members of different formats share columns, so all values are text, as in CSV.
    records = None
    for part in placed:
        fixed = [c for c in part.columns if c in (*PLACE, UNPARSED)]
        values = [v.cast("string").alias(c) for c, v in zip(part.columns, _quoted(part.columns), strict=True) if c not in fixed]
        texts = part.select(*fixed, *values)
        records = texts if records is None else records.unionByName(texts, allowMissingColumns=True)
    return records


def with_positions(some: DataFrame, records: DataFrame) -> DataFrame:
    """``some`` of the ``records`` with ``source_file`` and ``source_record``, their
    position among the file's records from 1, in place of ``PLACE``.  Only one
    row per split is counted and joined."""
    file, split, order = PLACE
    splits = records.groupBy(file, split).agg(F.min(order).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(file).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file, split, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    others = [c for c in some.columns if c not in PLACE]
    return some.join(offsets, [file, split]).select(
        F.col(file).alias("source_file"), (F.col(order) + F.col("_offset") + 1).alias("source_record"), *others
    )
