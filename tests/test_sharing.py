from collections import Counter

import pytest
from pyspark.sql import functions as F

from tokenferry.functions.crypto import decrypt_value
from tokenferry.operators.policy import encryptable
from tokenferry.plans import sharing
from tokenferry.plans.delivery import RunFailed, folder_destinations, run_spec
from tokenferry.plans.protection import CARD_CONTEXT, encrypt_column
from tokenferry.plans.spec import load_secret, load_spec
from tokenferry.session import new_work_dir
from tokenferry.tables import read_table, spec_rows


@pytest.mark.parametrize("name", ["small", "odd"])
def test_recipients_join_linked_tables_without_the_secret(spark, request, name):
    root = request.getfixturevalue(name)
    secret = load_secret(spark, root, 1)
    clear = [decrypt_value(c, secret, [None]) for c in ("customer_token", "name_token")]
    got = sharing.provision_linked_tables(spark, root).select("o_orderkey", clear[0], clear[1], "segment")
    customers = read_table(spark, root, "customer").select(F.col("c_custkey").alias("o_custkey"), "c_name", "c_mktsegment")
    expected = read_table(spark, root, "orders").join(customers, "o_custkey", "left").select("o_orderkey", F.col("o_custkey").cast("string"), "c_name", "c_mktsegment")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_tokens_are_traced_to_each_spec_and_record(spark, small):
    tokens = sharing.identity_tokens(spark, small)
    own = encrypt_column(spark, small).where("identification_card is not null").distinct()
    own = own.join(read_table(spark, small, "landing_files").where("spec_id = 1"), "file_id")
    expected = {tuple(r) for r in own.select("identification_card", "file_id", "line_no").collect()}
    assert {tuple(r) for r in tokens.where("spec_id = 1").select("token", "file_id", "line_no").collect()} == expected

    number = read_table(spark, small, "job_specs").join(tokens, "spec_id").where("secret_kind = 'number'").first()["spec_id"]
    rows = read_table(spark, small, "subject_rows").select("file_id", "line_no", "full_name", "identification_card")
    clear = decrypt_value("token", load_secret(spark, small, number), CARD_CONTEXT)
    back = tokens.where(F.col("spec_id") == number).join(rows, ["file_id", "line_no"]).select((clear == F.col("identification_card")).alias("same"))
    assert {r["same"] for r in back.collect()} == {True}

    token = min(expected)[0]
    leaked = spark.createDataFrame([(token,), (token,), ("made-up",), (None,)], "token string")
    traced = {tuple(r)[:4] for r in sharing.trace_tokens(leaked, tokens).collect()}
    assert traced == {("made-up", None, None, None)} | {(t, 1, f, n) for t, f, n in expected if t == token}


def test_plans_of_many_secrets_show_none(spark, small, capsys):
    sharing.identity_tokens(spark, small).explain(True)
    plan = capsys.readouterr().out
    secrets = [r["secret"] for r in read_table(spark, small, "job_specs").collect()]
    assert "redacted" in plan and not any(s in plan or s.encode().hex().upper() in plan for s in secrets)


def test_a_load_that_breaks_off_after_clearing_keeps_all_rows(spark, small):
    """Spec 22 empties its table first; the new rows then fail to be written."""
    dest, spec = folder_destinations(new_work_dir(spark, "t-clear")), load_spec(spark, small, 22)
    spec.rdbms["pre_sql"] = f"DELETE FROM {spec.rdbms['table']}"
    rows, table = spec_rows(spark, small, 22), dest.table(spec)
    run_spec(spark, spec, rows, dest, 1)
    before = Counter(map(tuple, table.read(spark).collect()))
    broken = rows.select("uuid").limit(1).select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        table.load(broken, "22-2", spec.rdbms["pre_sql"])
    assert Counter(map(tuple, table.read(spark).collect())) == before
    with pytest.raises(RunFailed):
        spec.rdbms["pre_sql"] = "DELEET FROM x"
        run_spec(spark, spec, rows, dest, 3)
    assert Counter(map(tuple, table.read(spark).collect())) == before and sum(before.values()) == rows.where(encryptable(spec.policy)).count()
