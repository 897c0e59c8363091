import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tokenferry.sinks import files as out
from tokenferry.sinks.ftp import FolderEndpoint, deliver_files
from tokenferry.sinks.kafka import FolderTopic, producer_options
from tokenferry.sinks.tables import FolderTable, StatementError
from tokenferry.sources.archives import read_zip_csv
from tokenferry.sources.files import read_csv, read_text_lines, reader_for, UnsupportedInput

# Made-up person rows with awkward values: NULL against empty, spaces,
# delimiters, quotes, line breaks, decomposed Unicode and a long value.
ODD_ROWS = [
    ("1", None, ""),
    ("2", "  padded  ", "a,b"),
    ("3", 'say "hi"', "line1\nline2\r\nline3"),
    ("4", "Nguyễn", "x|y;z"),
    ("5", "", "w" * 5000),
]
SCHEMA = "uuid string, full_name string, address string"


def _dir():
    return tempfile.mkdtemp(prefix="tf-test-")


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA).repartition(3)
    folder = _dir() + "/csv"
    out.write_csv(df, folder)
    out.write_csv(df, folder)
    assert sorted(read_csv(spark, folder).collect()) == sorted(df.collect())
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(f"{folder}/{name}", encoding="utf-8") as fh:
                assert fh.readline() == "uuid,full_name,address\n"


@pytest.mark.parametrize("n", [0, 7, 8, 70])
def test_max_lines_cap(spark, n):
    df = spark.range(n).select(F.col("id").cast("string").alias("v")).repartition(3)
    folder = _dir() + "/parts"
    out.split_by_max_lines(df, folder, 7, "json")
    counts = [r["records"] for r in out.record_counts(spark, folder, "json").collect()]
    if n == 0:
        assert counts == [] and out.written_parts(spark, folder, "json").count() == 0
        return
    assert sum(counts) == n and max(counts) <= 7


def test_file_count_split(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("v"))
    folder = _dir() + "/parts"
    out.split_by_file_count(df, folder, 6, "csv")
    back = read_csv(spark, folder).select("v", F.col("_metadata.file_path").alias("f"))
    assert back.count() == 100 and back.select("f").distinct().count() <= 6
    few = _dir() + "/few"
    out.split_by_file_count(spark.range(2).select(F.col("id").cast("string").alias("v")), few, 6, "csv")
    assert read_csv(spark, few).count() == 2


def test_text_output_has_no_header_and_keeps_lines(spark):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    folder = _dir() + "/txt"
    out.write_format(df, folder, "txt", ",")
    lines = [r[0] for r in spark.read.option("lineSep", "\n").text(folder).collect()]
    assert "uuid,full_name,address" not in lines
    assert "1,," in lines and "3,say \"hi\",line1" in lines


def test_unsupported_formats():
    with pytest.raises(UnsupportedInput):
        reader_for("/x/data.tar")
    with pytest.raises(UnsupportedInput):
        reader_for("/x/data.xyz")
    assert reader_for("/x/DATA.CSV") == "csv" and reader_for("/x/a.csv.zip") == "zip"


def _parts(spark, n=25, cap=10):
    folder = _dir()
    df = spark.range(n).select(F.col("id").cast("string").alias("v")).repartition(2)
    out.split_by_max_lines(df, folder + "/parts", cap, "json")
    return folder, lambda: (
        out.number_parts(out.written_parts(spark, folder + "/parts", "json"), out.PartNames("export", 42, "json"))
    )


def test_part_names_are_repeatable(spark):
    _, manifest = _parts(spark)
    a = sorted((r["part_index"], r["file_name"]) for r in manifest().collect())
    b = sorted((r["part_index"], r["file_name"]) for r in manifest().collect())
    assert a == b
    assert [i for i, _ in a] == list(range(len(a)))
    assert all(name == f"export_{i}_42.json" for i, name in a)


def test_ftp_upload_binary_and_atomic(spark):
    folder, manifest = _parts(spark)
    endpoint = FolderEndpoint(folder + "/ftp")
    receipts = deliver_files(manifest(), endpoint, "/inbound/x").collect()
    for r in receipts:
        local = folder + "/ftp" + r["remote_path"]
        assert os.path.getsize(local) == r["bytes"] and r["status"] == "uploaded"
    assert not [f for f in os.listdir(folder + "/ftp/inbound/x") if f.endswith(".part")]


class RefusingClient:
    def storbinary(self, cmd, fp, blocksize=8192):
        raise OSError("550 Permission denied (made-up failure for the test)")

    def rename(self, a, b):
        raise AssertionError("never reached")

    def quit(self):
        pass


class RefusingEndpoint:
    def connect(self):
        return RefusingClient()


def test_failed_upload_raises_and_keeps_staging(spark):
    folder, manifest = _parts(spark)
    with pytest.raises(Exception):
        deliver_files(manifest(), RefusingEndpoint(), "/inbound/x").collect()
    assert any(f.endswith(".json") for f in os.listdir(folder + "/parts"))


def test_text_lines_exact(spark):
    folder = _dir()
    with open(f"{folder}/7.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("﻿uuid|a\n1|x\n\n2|y\r\n")
    got = [(r["line_no"], r["value"]) for r in read_text_lines(spark, folder).orderBy("line_no").collect()]
    assert got == [(1, "﻿uuid|a"), (2, "1|x"), (3, ""), (4, "2|y\r"), (5, "")]


def test_zip_csv_members_read_in_memory(spark):
    folder = _dir()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a.csv", 'uuid,full_name\n1,"x\ny"\n2,\n3,""\n')
        zf.writestr("../escape.CSV", "uuid,full_name\n4,z\n")
        zf.writestr("docs/", b"")
        zf.writestr("notes.TXT", "not a table\n")
        inner = io.BytesIO()
        with zipfile.ZipFile(inner, "w") as nested:
            nested.writestr("b.csv", "uuid,full_name\n5,n\n")
        zf.writestr("more.zip", inner.getvalue())
    with open(f"{folder}/1.zip", "wb") as fh:
        fh.write(buf.getvalue())
    rows = read_zip_csv(spark, folder, ["uuid", "full_name"]).collect()
    got = sorted((r["member"], r["uuid"], r["full_name"]) for r in rows)
    assert got == [
        ("../escape.CSV", "4", "z"),
        ("a.csv", "1", "x\ny"),
        ("a.csv", "2", None),
        ("a.csv", "3", ""),
        ("more.zip/b.csv", "5", "n"),
    ]
    assert not os.path.exists(os.path.join(os.path.dirname(folder), "escape.CSV"))


def test_folder_table_statements(spark):
    table = FolderTable(_dir() + "/t", "public.share_x")
    table.append(spark.range(3).select(F.col("id").cast("string").alias("v")))
    with pytest.raises(StatementError):
        table.run_statement(spark, "DELEET FROM share")
    assert table.read(spark).count() == 3
    with pytest.raises(StatementError):
        table.run_statement(spark, "DELETE FROM public.share_x WHERE v = '1'")
    table.run_statement(spark, "SELECT v FROM public.share_x")
    table.run_statement(spark, "DELETE FROM public.share_x")
    assert table.read(spark).count() == 0
    batch = spark.range(2).select(F.col("id").cast("string").alias("v"))
    table.write_batch(batch, 7)
    table.write_batch(batch, 7)
    assert table.read(spark).count() == 2


def test_topic_log_and_producer_options(spark):
    topic = FolderTopic(_dir() + "/topics", "t.one", "All")
    msgs = spark.createDataFrame([("k1", "a;b"), (None, "c")], "key string, value string")
    topic.publish(msgs)
    topic.publish(msgs)
    back = topic.read_decoded(spark).collect()
    assert sorted((r["key"] or "", r["value"]) for r in back) == sorted([("k1", "a;b"), ("", "c")] * 2)
    assert producer_options("All", {"linger.ms": "5"}) == {"kafka.linger.ms": "5", "kafka.acks": "all"}


def test_dense_index_is_gapless_and_ordered(spark):
    df = spark.range(0, 5000, 7).select(F.format_string("p%06d", "id").alias("path")).repartition(5)
    got = out.dense_index(df, "path", "i").orderBy("i").collect()
    assert [r["i"] for r in got] == list(range(len(got)))
    assert [r["path"] for r in got] == sorted(r["path"] for r in got)


def test_text_lines_across_splits(spark):
    folder = _dir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)] + [""]
    with open(f"{folder}/big.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = sorted((r["line_no"], r["value"]) for r in read_text_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(lines, start=1))
