import pytest
from pyspark.sql import functions as F

from tokenferry.functions.text import concat_columns
from tokenferry.operators import columns as ops


def test_rename_swaps_chains_and_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert ops.rename_columns(df, [(1, "a", "b"), (2, "b", "a")]).columns == ["b", "a"]
    assert ops.rename_columns(df, [(1, "a", "b"), (2, "b", "c")]).columns == ["b", "c"]
    assert ops.rename_columns(df, [(1, "absent", "x")]).columns == ["a", "b"]
    swapped = ops.rename_columns(df, [(1, "a", "b"), (2, "b", "a")]).first()
    assert (swapped["b"], swapped["a"]) == (1, 2)


def test_rename_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "full_name int, phone int, email int")
    entries = [(3, "phone", "mobile"), (1, "Full_Name", "name"), (2, "phone", "msisdn"), (4, "email", None), (5, "key", "key")]
    assert ops.rename_columns(df, entries).columns == ["name", "msisdn", "email"]
    assert ops.rename_columns(df, [(1, "phone", "key")]).columns == ["full_name", "phone", "email"]


def test_add_constant_replaces_in_place_without_case(spark):
    df = spark.createDataFrame([(1, "x")], "a int, Email string")
    out = ops.add_constant(ops.add_constant(df, "email", None, "string"), "src", "landing")
    assert out.columns == ["a", "Email", "src"]
    assert out.first()["Email"] is None and out.first()["src"] == "landing"


def test_drop_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert ops.drop_columns(df, ["a", "key"]).columns == ["b"]


def test_kafka_records_and_delimited_lines(spark):
    df = spark.createDataFrame([("a", None, "c")], "uuid string, b string, c string")
    rec = ops.kafka_records(df, "uuid", ";").first()
    assert (rec["key"], rec["value"]) == ("a", "a;;c")
    assert ops.kafka_records(df, "uuid", ";", skip_nulls=True).first()["value"] == "a;c"
    lines = ops.delimited_lines(df, "|")
    assert lines.columns == ["uuid|b|c"] and lines.first()[0] == "a||c"
    with pytest.raises(ValueError):
        ops.kafka_records(df, "missing")


def test_concat_columns_null(spark):
    df = spark.createDataFrame([("a", " ", "c"), ("a", None, "c")], "x string, y string, z string")
    got = [r[0] for r in df.select(concat_columns(["x", "y", "z"], ", ")).collect()]
    assert got == ["a,  , c", None]


def test_preview_is_top_k(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("k"))
    plan = ops.preview(df, ["k"], 5)
    assert [r["k"] for r in plan.collect()] == [0, 1, 2, 3, 4]
    assert "TakeOrderedAndProject" in plan._jdf.queryExecution().executedPlan().toString()
