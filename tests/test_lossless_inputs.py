"""Inputs that a reader must not lose rows, columns or values of; all made up."""

import io
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from tokenferry.sources.archives import read_zip_csv
from tokenferry.sources.files import read_csv
from tokenferry.tables import spread


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


def _folder(files):
    folder = tempfile.mkdtemp()
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(data)
    return folder


def test_deeply_nested_archives_are_read(spark):
    data = _zip({"rows.csv": "uuid\n7\n"})
    for level in range(6):
        data = _zip({f"level{level}.zip": data})
    assert [r["uuid"] for r in read_zip_csv(spark, _folder({"a.zip": data})).collect()] == ["7"]


def test_empty_archives_have_no_members(spark):
    outer = _zip({"rows.csv": "uuid\n7\n", "inner.zip": _zip({})})
    assert [r["uuid"] for r in read_zip_csv(spark, _folder({"a.zip": outer, "b.zip": _zip({})})).collect()] == ["7"]


def test_members_with_different_headers_keep_all_columns(spark):
    rows = read_zip_csv(spark, _folder({"a.zip": _zip({"a.csv": "uuid,bank\n1,x\n", "b.csv": "phone,uuid\n5,2\n"})}))
    assert set(rows.columns) == {"archive", "member", "uuid", "bank", "phone"}
    assert {(r["uuid"], r["bank"], r["phone"]) for r in rows.collect()} == {("1", "x", None), ("2", None, "5")}


def test_long_values_in_archives(spark):
    rows = read_zip_csv(spark, _folder({"a.zip": _zip({"a.csv": "uuid,address\n1," + "x" * 200_000 + "\n"})}))
    assert rows.select(F.length("address")).first()[0] == 200_000


def test_csv_files_with_different_headers_fail(spark):
    folder = _folder({"a.csv": b"uuid,bank\n1,x\n", "b.csv": b"bank,uuid\ny,2\n"})
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, folder).collect()


def test_manifests_are_dealt_over_tasks(spark):
    manifest = spark.range(20).selectExpr("concat('archive', id) as archive_name")
    used = spread(manifest, "archive_name").groupBy("archive_name").count().select(F.spark_partition_id()).distinct().count()
    assert used > 1
