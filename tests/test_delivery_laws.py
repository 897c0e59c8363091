"""Laws the delivery reports must satisfy, checked on the small and odd tables."""

import pytest
from pyspark.sql import functions as F

from tokenferry.plans import delivery
from tokenferry.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _bag(df, cols=None):
    return sorted(map(repr, (df.select(*cols) if cols else df).collect()))


def test_reconciliation_after_a_correct_run_is_zero(spark, folder):
    rows = delivery.reconcile_delivery(spark, folder)
    assert rows.where(F.col("diff") != 0).count() == 0
    assert rows.where(F.col("customer_id").isNull()).count() <= 1


def test_no_secret_in_delivery_or_backup(spark, folder):
    got = {r["column_name"]: r["hits"] for r in delivery.secret_leak_audit(spark, folder).collect()}
    assert "<backup>" in got and "key" not in got
    assert all(v == 0 for v in got.values())


def test_restore_equals_delivery(spark, folder):
    assert _bag(delivery.restore_from_backup(spark, folder)) == _bag(delivery.provision_to_jdbc(spark, folder))


def test_json_round_trip_is_exact(spark, folder):
    assert _bag(delivery.write_json(spark, folder)) == _bag(read_table(spark, folder, "subject_rows"))


def test_csv_round_trip_is_exact(spark, folder):
    cols = ["uuid", "full_name", "identification_card", "birthdate", "bank", "phone", "email", "address"]
    assert _bag(delivery.write_csv(spark, folder), cols) == _bag(read_table(spark, folder, "subject_rows"), cols)


def test_split_parts_respect_the_cap(spark, folder):
    parts = delivery.split_by_max_lines(spark, folder).collect()
    assert all(1 <= p["records"] <= 1000 for p in parts)
    assert sum(p["records"] for p in parts) == read_table(spark, folder, "subject_rows").count()
