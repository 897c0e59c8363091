"""Job-file runs over every input format; all rows are made up."""

import io
import warnings
import zipfile

import pytest
from pyspark.sql import functions as F

from tokenferry.plans import delivery
from tokenferry.plans.spec import spec_from_mapping
from tokenferry.session import new_work_dir
from tokenferry.sources.files import UnsupportedInput


def run_without_bank(spark, path):
    return run(spark, path, column="uuid")


def run(spark, path, column="bank", delimiter=None):
    """Rows delivered by a job over ``path``, and the rows it set aside."""
    job = {
        "encryption": {"key": "made-up-secret", "columns": {column: "key, full_name"}},
        "mappingColumn": {"uuid": "customer"},
        "storage": {"nameFile": str(path), "delimiter": delimiter},
        "backup": {"pathFileExport": "/backup", "exportFileName": "/rows_%s.csv"},
        "target": {"type": "RDBMS"},
        "RDBMSConfig": {"jdbcUrl": "jdbc:postgresql://db.example.invalid/demo", "table": "demo"},
    }
    dest = delivery.folder_destinations(new_work_dir(spark, "t-inputs"))
    report = delivery.provision_job_file(spark, job, dest)
    assert report.status == "SUCCESS"
    return dest.table(spec_from_mapping(job)).read(spark), spark.read.parquet(report.staged.removesuffix("staged") + "quarantine")


def test_nested_json_is_delivered_as_text(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"uuid": "1", "full_name": "an example", "bank": "12", "contact": {"phone": "5"}, "tags": ["a", "b"]}\n'
        '{"uuid": "2", "bank": "13"}\n{"uuid": "3", "full_name": "bo", "bank": "14"}\n'
    )
    rows, aside = run(spark, tmp_path / "a.json")
    got = {r["customer"]: (r["contact"], r["tags"]) for r in rows.collect()}
    assert got == {"1": ('{"phone":"5"}', '["a","b"]'), "3": (None, None)}
    (bad,) = aside.collect()
    assert bad["source_file"].endswith("/a.json") and (bad["source_record"], bad["null_column"]) == (2, "full_name")


def test_mixed_archive_is_delivered_whole(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("a.csv", "uuid,full_name,bank\n1,an example,12\n2,,13\n3,bo,14\n4,,15\n")
        zf.writestr("sub/b.JSON", '{"uuid": 5, "full_name": "cy", "bank": "16", "contact": {"phone": "7"}}\n')
    rows, aside = run(spark, tmp_path / "a.zip")
    assert set(rows.columns) == {"customer", "full_name", "bank", "contact"}
    assert {r["customer"] for r in rows.collect()} == {"1", "3", "5"}
    # An empty unquoted field is NULL, so the rule has no context for it.
    assert {(r["source_file"][-12:], r["source_record"]) for r in aside.collect()} == {("/a.zip/a.csv", 2), ("/a.zip/a.csv", 4)}


CUT = '{"uuid": "9", "full_name": "dee", "bank": "31415926535897932'  # a line cut off on purpose


@pytest.mark.parametrize("zipped", [False, True])
def test_broken_lines_are_set_aside_and_never_delivered(spark, tmp_path, zipped):
    text = '{"uuid": "1", "full_name": "an example", "bank": "12"}\n\n' + CUT + '\n{"uuid": "2", "full_name": "bo", "bank": "13"} {}\n'
    if zipped:
        with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
            zf.writestr("a.json", text)
    else:
        (tmp_path / "a.json").write_text(text)
    rows, aside = run(spark, tmp_path / ("a.zip" if zipped else "a.json"))
    assert set(rows.columns) == {"customer", "full_name", "bank"} and [r["customer"] for r in rows.collect()] == ["1"]
    got = {(r["source_file"].rsplit("/", 1)[1], r["source_record"], r["reason"]) for r in aside.collect()}
    assert got == {("a.json", 2, "unparsed"), ("a.json", 3, "unparsed")}
    written = spark.read.text(str(aside.inputFiles()[0]).rsplit("/tokenferry/", 1)[0], recursiveFileLookup=True, pathGlobFilter="*.csv")
    assert written.where(F.col("value").contains("31415926535897932")).isEmpty()


def test_nested_values_keep_their_text(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"uuid": "1", "full_name": "an", "extra": {"z": 12345678901234567890123456789012345678901234567890, "a": [1, "é"]}}\n')
    rows, _ = run_without_bank(spark, tmp_path / "a.json")
    assert rows.first()["extra"] == '{"z":12345678901234567890123456789012345678901234567890,"a":[1,"é"]}'


def test_members_of_one_name_and_delimited_text(spark, tmp_path):
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as zf:
        zf.writestr("../deep.txt", "bank|uuid|full_name\n11|6|flo\n# made-up note\n\n|7|gus\n")
    with warnings.catch_warnings(), zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        warnings.simplefilter("ignore")  # two members have one name on purpose
        zf.writestr("a.csv", "uuid,full_name,bank\n1,an,12\n")
        zf.writestr("a.csv", "bank,uuid,full_name\n13,2,bo\n")
        zf.writestr("in.zip", inner.getvalue())
    rows, aside = run(spark, tmp_path / "a.zip", delimiter="|")
    assert {(r["customer"], r["full_name"], r["bank"] is None) for r in rows.collect()} == {("1", "an", False), ("2", "bo", False), ("6", "flo", False), ("7", "gus", True)}
    assert [(r["source_file"].split("a.zip/")[1], r["reason"]) for r in aside.collect()] == [("in.zip/../deep.txt", "unparsed")]


def test_archives_with_other_members_are_refused(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.writestr("a.csv", "uuid,full_name,bank\n1,an example,12\n")
        zf.writestr("b.xlsx", "made up")
    with pytest.raises(UnsupportedInput, match="b.xlsx"):
        run(spark, tmp_path / "a.zip")
