"""Reports without a SQL statement, checked against brute-force results."""

import pytest
from pyspark.sql import functions as F

from tokenferry import PERSON_COLUMNS
from tokenferry.plans import operations, protection, shaping, spec, topics
from tokenferry.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_length_quantiles_within_one_percent_rank(spark, folder):
    got = {r["column_name"]: r for r in shaping.approx_length_quantiles(spark, folder).collect()}
    rows = read_table(spark, folder, "subject_rows").select(*PERSON_COLUMNS).toPandas()
    for c in PERSON_COLUMNS:
        lengths = sorted(len(v.encode("utf-8")) for v in rows[c] if v is not None)
        n = len(lengths)
        assert got[c]["non_null"] == n
        for q, key in ((0.5, "p50"), (0.99, "p99")):
            v = got[c][key]
            lo = sum(1 for x in lengths if x < v)
            hi = sum(1 for x in lengths if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_estimates_within_five_percent(spark, folder):
    got = {(r["source"], r["name"]): r["estimate"] for r in topics.approx_distinct_keys(spark, folder).collect()}
    recs = read_table(spark, folder, "topic_records").select("topic", F.col("key").cast("string").alias("key")).toPandas()
    for topic, grp in recs.groupby("topic"):
        exact = grp["key"].dropna().nunique()
        assert abs(got[("topic", topic)] - exact) <= 0.05 * exact
    rows = read_table(spark, folder, "subject_rows").join(
        read_table(spark, folder, "landing_files").select("file_id", "spec_id"), "file_id"
    ).select("spec_id", "uuid").toPandas()
    for sid, grp in rows.groupby("spec_id"):
        exact = grp["uuid"].dropna().nunique()
        assert abs(got[("spec", str(sid))] - exact) <= 0.05 * exact


def test_encrypt_table_keeps_untouched_columns(spark, folder):
    enc = protection.encrypt_table(spark, folder).toPandas()
    src = read_table(spark, folder, "subject_rows").where(
        ~(F.col("identification_card").isNotNull() & F.col("full_name").isNull())
    ).toPandas()
    assert len(enc) == len(src)
    keep = ["file_id", "line_no", "uuid", "full_name", "birthdate", "phone", "email", "address"]
    key = lambda df: sorted(map(repr, df[keep].astype(object).where(df[keep].notna(), None).values.tolist()))
    assert key(enc) == key(src)
    assert sorted(enc["bank"].isna()) == sorted(src["bank"].isna())


def test_rotation_equals_direct_encryption(spark, folder):
    rotated = protection.rotate_secret(spark, folder, 13)
    from tokenferry.operators.policy import encrypt_table
    from tokenferry.plans.spec import load_secret

    direct = encrypt_table(read_table(spark, folder, "subject_rows"), protection.ACCOUNT_POLICY, load_secret(spark, folder, 13))
    assert sorted(rotated.collect()) == sorted(direct.select("file_id", "line_no", "identification_card", "bank").collect())


def test_derive_row_key_laws(spark):
    df = spark.createDataFrame([("ann lee",), ("ann, lee",), ("Ann lee",), (None,)], "full_name string")
    from tokenferry.functions.crypto import Secret, derive_row_key

    keys = [r[0] for r in df.select(F.hex(derive_row_key(Secret("demo"), [None, "full_name"]))).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and keys[3] is None


def test_validate_report_agrees_with_spec_checks(spark, folder):
    from tokenferry.plans.spec import load_spec

    got = {r["spec_id"]: list(r["problems"]) for r in spec.validate_job_spec(spark, folder).collect()}
    for sid, problems in got.items():
        assert problems == load_spec(spark, folder, sid).problems()


def test_match_input_files_glob(spark, folder):
    import re

    got = {r["file_id"]: r["matches"] for r in operations.match_input_files(spark, folder).collect()}
    files = read_table(spark, folder, "landing_files").join(
        read_table(spark, folder, "job_specs").select("spec_id", "input_name"), "spec_id", "left"
    ).collect()
    for f in files:
        base = f["path"].rsplit("/", 1)[-1]
        pat = f["input_name"]
        rx = "".join(".*" if ch == "*" else re.escape(ch) for ch in pat)
        assert got[f["file_id"]] == bool(re.fullmatch(rx, base, re.DOTALL))


def test_quarantine_forecast_matches_per_spec_runs(spark, folder):
    from tokenferry.operators.policy import Policy, Rule
    from tokenferry.plans.spec import load_spec
    from tokenferry.tables import spec_rows

    got = {
        (r["spec_id"], r["target_column"], r["null_column"]): (r["rows"], r["files"])
        for r in protection.quarantine_forecast(spark, folder).collect()
    }
    expected = {}
    cols = set(read_table(spark, folder, "subject_rows").columns)
    for sid in [r["spec_id"] for r in read_table(spark, folder, "job_specs").collect()]:
        spec_ = load_spec(spark, folder, sid)
        usable = [
            r for r in spec_.policy.rules
            if r.target in cols and r.context_columns and all(c in cols for c in r.context_columns)
        ]
        q = protection.quarantined_rows(spec_rows(spark, folder, sid), Policy(tuple(Rule(r.target, r.context) for r in usable)))
        for r in q.groupBy("target_column", "null_column").agg(F.count("*").alias("n"), F.countDistinct("file_id").alias("f")).collect():
            expected[(sid, r["target_column"], r["null_column"])] = (r["n"], r["f"])
    assert got == expected
