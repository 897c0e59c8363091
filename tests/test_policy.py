import pytest
from pyspark.sql import functions as F

from tokenferry.functions.crypto import Secret
from tokenferry.operators.policy import (
    Policy,
    PolicyError,
    decrypt_table,
    encrypt_table,
    encryptable,
    rotate_secret,
    split_context,
    unencryptable,
)
from tokenferry.plans import protection

# Made-up person rows for the tests.
ROWS = [
    (1, "ann", "C1", "111"),
    (2, None, "C2", "222"),  # identification with no name: cannot be encrypted
    (3, None, None, None),
    (4, "bo, x", "C4", None),
]
SCHEMA = "id int, full_name string, identification_card string, bank string"


def test_split_context_is_exact():
    assert split_context("key, full_name") == ("key", "full_name")
    assert split_context("key,uuid") == ("key,uuid",)
    assert split_context(" key ") == (" key ",)


def test_encrypt_drops_unencryptable_and_keeps_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pol = Policy.of([("bank", "key"), ("identification_card", "key, full_name")])
    out = {r["id"]: r for r in encrypt_table(df, pol, Secret("s")).collect()}
    assert set(out) == {1, 3, 4}
    assert out[3]["bank"] is None and out[4]["bank"] is None
    assert out[1]["bank"] != "111" and out[1]["full_name"] == "ann"


def test_a_rule_listed_again_is_applied_once(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pairs = [("bank", "key"), ("identification_card", "key, full_name")]
    once, again = Policy.of(pairs), Policy.of(pairs * 2)
    assert again.problems(df.columns) == ["duplicate_rule"]
    enc = encrypt_table(df, again, Secret("s"))
    assert sorted(enc.collect()) == sorted(encrypt_table(df, once, Secret("s")).collect())
    assert sorted(decrypt_table(enc, again, Secret("s")).collect()) == sorted(r for r in df.collect() if r["id"] != 2)
    with pytest.raises(PolicyError, match="duplicate_rule"):
        encrypt_table(df, Policy.of([("bank", "key"), ("bank", "key, full_name")]), Secret("s"))


@pytest.mark.parametrize("condition", [unencryptable, encryptable])
def test_a_rule_listed_often_is_evaluated_once(spark, condition):
    pairs = [("identification_card", "key, full_name")]
    once, often = (str(condition(Policy.of(pairs * n))).count("full_name") for n in (1, 50))
    assert once == often > 0


def test_a_rule_listed_often_is_named_as_often(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pairs = [("bank", "key"), ("identification_card", "key, full_name")]
    named = {r[0]: r[1] for r in df.select("id", F.size(unencryptable(Policy.of(pairs * 50)))).collect()}
    assert named == {r["id"]: 50 if r["id"] == 2 else 0 for r in df.collect()}


def test_exposure_with_a_rule_listed_again(spark, small, tmp_path):
    """Rules repeated under other numbers, as made up for this test."""
    for name in ("job_specs", "column_mappings", "subject_rows"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    rules = spark.read.parquet(f"{small}/encryption_rules.parquet")
    rules.union(rules.withColumn("rule_no", (F.col("rule_no") + 100).cast("int"))).write.parquet(f"{tmp_path}/encryption_rules.parquet")
    expected = protection.compat_token_exposure(spark, small).collect()
    assert protection.compat_token_exposure(spark, str(tmp_path)).collect() == expected


def test_chained_policy_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pol = Policy.of([("full_name", "key"), ("identification_card", "key, full_name"), ("bank", "key")])
    enc = encrypt_table(df, pol, Secret("s"))
    back = decrypt_table(enc, pol, Secret("s"))
    assert sorted(back.collect()) == sorted(r for r in df.collect() if r["id"] != 2)


def test_rotation_equals_direct_encryption(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pol = Policy.of([("bank", "key"), ("identification_card", "key, full_name")])
    rotated = rotate_secret(encrypt_table(df, pol, Secret("old")), pol, Secret("old"), Secret("new"))
    direct = encrypt_table(df, pol, Secret("new"))
    assert sorted(rotated.collect()) == sorted(direct.collect())


def test_policy_checked_before_reading(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where(F.raise_error("read") == F.lit(None))
    with pytest.raises(PolicyError):
        encrypt_table(df, Policy.of([("nickname", "key")]), Secret("s"))
    with pytest.raises(PolicyError):
        encrypt_table(df, Policy.of([("bank", "key, bank")]), Secret("s"))


def test_empty_policy_is_identity(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(encrypt_table(df, Policy(), Secret("s")).collect()) == sorted(df.collect())


def test_unencryptable_reasons(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pol = Policy.of([("identification_card", "key, full_name")])
    got = df.select("id", F.explode(unencryptable(pol)).alias("q")).collect()
    assert [(r["id"], r["q"]["target_column"], r["q"]["null_column"]) for r in got] == [
        (2, "identification_card", "full_name")
    ]


def test_job_file_mapping_edge_cases():
    import yaml

    from tokenferry.plans.spec import spec_from_mapping

    # A made-up job file: numeric secret, list-valued and NULL renames, no mapping section.
    job = yaml.safe_load(
        """
encryption:
  key: 685355736
  columns:
    bank: key
mappingColumn:
  phone: [msisdn, mobile]
  email:
storage: {nameFile: /in/x.csv}
backup: {pathFileExport: /b, exportFileName: /x_%s.csv}
target: {type: Kafka}
KafkaConfig: {topic: t, ack: All, delimiter: ";", brokers: "broker.invalid:9092"}
"""
    )
    spec = spec_from_mapping(job)
    assert spec.secret.kind == "number" and spec.secret.json_text() == "685355736"
    assert spec.output_columns(["uuid", "phone", "email"]) == ["uuid", "msisdn", "email"]
    assert spec.target == "kafka" and spec.kafka["key_column"] == "uuid"
    assert spec.problems(["uuid", "bank", "phone", "email"]) == []
    assert spec.backup_file(7) == "/b/x_7.csv"
    del job["mappingColumn"]
    assert spec_from_mapping(job).output_columns(["uuid"]) == ["uuid"]
