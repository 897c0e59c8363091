"""Large CSV files read in splits; all rows are made up."""

import random

import pytest

from tokenferry.sources.csv_records import csv_records, index_records, read_csv_records
from tokenferry.sources.files import read_csv


@pytest.fixture
def small_splits(spark):
    """Splits of about 300 bytes, so that small files have many."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _file(seed, end="\n"):
    rng = random.Random(seed)
    values = ["", '""', "plain", '"a\nb"', '"say ""hi"", é🙂"', '"\n\n,"', " spaced ", '"' + "long\n" * 200 + '"', '"x""\n"']
    lines = ["id,note,more"] + [f"{i},{rng.choice(values)},{rng.choice(values)}" for i in range(150)]
    return (end.join(lines) + rng.choice(["", end])).encode()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_many_tasks_read_what_one_reads(spark, small_splits, tmp_path, seed):
    (tmp_path / "a.csv").write_bytes(_file(seed))
    (tmp_path / "b.csv").write_bytes(b"\xef\xbb\xbf" + _file(seed + 10) if seed else b"id,note,more\n\n1,,\n")
    rows = read_csv_records(spark, str(tmp_path))
    assert csv_records(spark, str(tmp_path)).select("split").distinct().count() > 20
    assert _rows(rows) == _rows(read_csv(spark, str(tmp_path)))


def test_carriage_returns(spark, small_splits, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,note\r\n1,"a\r\nb"\r\n2,\r\n')
    assert _rows(read_csv_records(spark, str(tmp_path))) == [("1", "a\r\nb"), ("2", None)]


def test_index_gives_the_bytes_of_each_record(spark, small_splits, tmp_path):
    data = _file(7)
    (tmp_path / "a.csv").write_bytes(data)
    found = index_records(spark, str(tmp_path), {"id": "int"}).orderBy("record_no").collect()
    at = data.index(b"\n") + 1
    for i, r in enumerate(found):
        assert (r["record_no"], r["id"], r["byte_start"]) == (i + 1, i, at)
        assert data[at:].startswith(f"{i},".encode())
        at += r["byte_length"]
    assert len(found) == 150 and at == len(data)


def test_another_header_fails_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\n")
    (tmp_path / "b.csv").write_text("note,id\nx,1\n")
    with pytest.raises(Exception, match="another header in"):
        read_csv_records(spark, str(tmp_path)).collect()
