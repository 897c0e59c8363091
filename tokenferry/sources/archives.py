"""Reading members of ZIP archives as tables.

Archives are listed with Spark's binary-file source (paths and sizes only, no
content).  A first pass reads each archive's central directory and yields one
row per member; the member list is then spread over tasks, so an archive with
many members is read by many tasks.  Each task opens its archive from shared
storage and streams its members through the CSV or line reader in bounded
batches.  Members are opened by their position, as several may have one name,
and no member's name is ever used as a path, so names such as ``../x.csv``
escape nothing.  An archive inside an archive is first copied, as a stream, to
a work folder under a name of its own, and then read like any other, however
deep it lay; its members are named ``outer.zip/inner``.
"""

from __future__ import annotations

import csv
import hashlib
import io
import shutil
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir
from ..sinks.storage import open_fs, open_output
from ..tables import spread

BATCH_ROWS = 10_000
#: ``source`` is the archive file that holds the member at ``place``: the archive
#: itself, or the copy of one inside it.
MEMBER_SCHEMA = "archive string, member string, size bigint, source string, place int"
UNPARSED = "_unparsed"


class _ArchiveFile(io.BufferedReader):
    """An open file that answers a seek before its start as :mod:`zipfile` expects,
    which tries one to find out that an archive is empty."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as exc:
            raise OSError(str(exc)) from exc


def _open_archive(uri: str) -> zipfile.ZipFile:
    fs, path = open_fs(uri)
    return zipfile.ZipFile(_ArchiveFile(fs.open_input_file(path)))


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive, prefix, source in zip(batch["archive"], batch["prefix"], batch["source"]):
            with _open_archive(source) as zf:
                rows.extend((archive, prefix + m.filename, m.file_size, source, i) for i, m in enumerate(zf.infolist()) if not m.is_dir())
        yield pd.DataFrame(rows, columns=["archive", "member", "size", "source", "place"])


def _copy_inner(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            copies = []
            for source, place in zip(batch["source"], batch["place"]):
                copies.append(f"{folder}/{hashlib.sha256(f'{source} {place}'.encode()).hexdigest()}.zip")
                with _open_archive(source) as zf, _open_member(zf, place) as member, open_output(copies[-1]) as out:
                    shutil.copyfileobj(member, out, 1 << 20)
            yield pd.DataFrame({"archive": batch["archive"], "prefix": batch["member"] + "/", "source": copies})

    return run


def zip_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per file member of every archive under ``path``, at any depth:
    ``archive``, ``member`` (as stored; nested members as ``outer.zip/inner``),
    ``size``, and where to read it (``source``, ``place``)."""
    work = new_work_dir(spark, "zip-members")
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]").load(path)
    found = found.select(F.col("path").alias("archive"), F.lit("").alias("prefix"), F.col("path").alias("source"))
    depth = 0
    while True:
        found.mapInPandas(_list_members, MEMBER_SCHEMA).write.parquet(f"{work}/members-{depth}")
        members = spark.read.schema(MEMBER_SCHEMA).parquet(f"{work}/members-{depth}")
        inner = members.where(F.lower("member").endswith(".zip"))
        if inner.isEmpty():
            break
        schema = "archive string, prefix string, source string"
        spread(inner).mapInPandas(_copy_inner(f"{work}/inner"), schema).write.parquet(f"{work}/archives-{depth}")
        found = spark.read.schema(schema).parquet(f"{work}/archives-{depth}")
        depth += 1
    return spark.read.schema(MEMBER_SCHEMA).parquet(*[f"{work}/members-{d}" for d in range(depth + 1)])


def _open_member(zf: zipfile.ZipFile, place: int):
    return zf.open(zf.infolist()[place])


def _text(stream) -> io.TextIOWrapper:
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")


def _records(stream):
    """RFC 4180 records with multi-line values of any length; an unquoted empty
    field reads as None and a quoted empty field as ''."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(_text(stream), quoting=csv.QUOTE_NOTNULL, strict=False)


def _delimited(stream, delimiter: str):
    """Fields of delimited lines without quotes; an empty one is None."""
    for line in _text_lines(stream, "utf-8-sig"):
        if line:
            yield [field or None for field in line.split(delimiter)]


def _rows(columns: Sequence[str], delimiter: str | None):
    """Records of members by the names in their headers.  A delimited line whose
    fields don't match the header has no values and is marked as unparsed."""
    names = ["archive", "member", UNPARSED, *columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, member, source, place in zip(*(batch[c] for c in ("archive", "member", "source", "place"))):
                with _open_archive(source) as zf, _open_member(zf, place) as raw:
                    records = _delimited(raw, delimiter) if delimiter else _records(raw)
                    header = next(records, None)
                    if header is None:
                        continue
                    pos = {name: i for i, name in enumerate(header)}
                    idx = [pos.get(c) for c in columns]
                    out = []
                    for rec in records:
                        if not rec:
                            continue
                        bad = delimiter is not None and len(rec) != len(header)
                        out.append((uri, member, bad, *[rec[i] if not bad and i is not None and i < len(rec) else None for i in idx]))
                        if len(out) >= BATCH_ROWS:
                            yield pd.DataFrame(out, columns=names)
                            out = []
                    if out:
                        yield pd.DataFrame(out, columns=names)

    return run


def _selected(members: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    lowered = F.lower(F.col("member"))
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | lowered.endswith(s.lower())
    return spread(members.where(cond))


def read_zip_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per CSV record of every ``.csv`` member (any case) of every
    archive under ``path``: ``archive`` path, ``member`` name as stored, then
    ``columns`` as text.  Without ``columns`` every member's header is read,
    and the rows have all their columns; a member that lacks one has NULL there."""
    return member_rows(zip_members(spark, path), [".csv"], columns).drop(UNPARSED)


def member_rows(members: DataFrame, suffixes: Sequence[str], columns: Sequence[str] | None = None, delimiter: str | None = None) -> DataFrame:
    """Records of the ``members`` whose names end with one of ``suffixes``, by the
    names in their headers: CSV, or lines of fields with a ``delimiter`` between."""
    members = _selected(members, suffixes)
    if columns is None:
        columns = _all_headers(members, delimiter)
    fixed = [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()), T.StructField(UNPARSED, T.BooleanType())]
    schema = T.StructType(fixed + [T.StructField(c, T.StringType()) for c in columns])
    return members.mapInPandas(_rows(list(columns), delimiter), schema)


def _headers(delimiter: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, place in zip(batch["source"], batch["place"]):
                with _open_archive(source) as zf, _open_member(zf, place) as raw:
                    records = _delimited(raw, delimiter) if delimiter else _records(raw)
                    rows.extend((name, at) for at, name in enumerate(next(records, None) or []))
            yield pd.DataFrame(rows, columns=["name", "place"])

    return run


def _all_headers(members: DataFrame, delimiter: str | None) -> list[str]:
    """The distinct column names of all members, in the order of their places."""
    names = members.mapInPandas(_headers(delimiter), "name string, place int").where("name is not null").groupBy("name")
    return [r["name"] for r in names.agg(F.min("place").alias("place")).orderBy("place", "name").collect()]


def _text_lines(stream, encoding: str = "utf-8") -> Iterator[str]:
    for line in io.TextIOWrapper(stream, encoding=encoding, newline="\n"):
        yield line[:-1] if line.endswith("\n") else line


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["archive", "member", "line_no", "value"]
    for batch in batches:
        for uri, member, source, place in zip(*(batch[c] for c in ("archive", "member", "source", "place"))):
            with _open_archive(source) as zf, _open_member(zf, place) as raw:
                out = []
                for i, line in enumerate(_text_lines(raw), start=1):
                    out.append((uri, member, i, line))
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=names)


def read_zip_lines(spark: SparkSession, path: str, suffixes: Sequence[str]) -> DataFrame:
    """One row per line-feed-terminated line of every member whose name ends
    with one of ``suffixes`` (any case): ``archive``, ``member``, ``line_no``
    from 1 and ``value``.  Suits JSON-lines and text members."""
    return member_lines(zip_members(spark, path), suffixes)


def member_lines(members: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Like :func:`read_zip_lines`, for members that are listed already."""
    return _selected(members, suffixes).mapInPandas(_lines, "archive string, member string, line_no long, value string")
