import pytest
from pyspark.sql import functions as F

from tokenferry.functions import crypto
from tokenferry.functions.crypto import COMPAT, GCM, Secret

# Known-answer vectors for the compat format (secret "demo", context key,
# full_name).  Names, numbers and secrets here are made up for the tests.
DEMO_VECTORS = [
    ("A-100", "ann lee", "s+1dxLoAbRcffgkOJdPleA/EbnAuzgA1zJbf/b5Bemo="),
    ("A-100", "ann, lee", "s+1dxLoAbRcffgkOJdPleA/EbnAuzgA1zJbf/b5Bemo="),
    ("", "ann lee", "s+1dxLoAbRcffgkOJdPleCI7VnFuuN881Funl/EyLxk="),
    ("0123456789abcdef", "bo", "cRaKYFSMuppTo47+bkn5qfEI7BZwRSdAeg0rWq8RPID8AlqWNPzVDEOMmz67t+Ky"),
    ("Việt 東京", "bo", "cRaKYFSMuppTo47+bkn5qQOx5opUcfuXBxEgwIWDnUA="),
    ("x" * 32, "bo", "cRaKYFSMuppTo47+bkn5qRGbbpVBriFJ4S1Bu6e6J3Um9KZTIibMjEHbfGiPotLY1qBvhjWkveAi8u+iWxuVPw=="),
]

# Tokens of two account numbers under the placeholder secret "secret-key" with context [key].
ACCOUNT_VECTORS = [
    ("19001999", "Z4EGoStSAcNbT6wg7ZD7kRhIkywtprWJvRq98Z3uqY0="),
    ("19001998", "Z4EGoStSAcNbT6wg7ZD7kbGZfJaNNkQOcQw+b9PjJ10="),
]


def test_compat_vectors_with_context(spark):
    df = spark.createDataFrame([(v, n) for v, n, _ in DEMO_VECTORS], "v string, n string")
    tok = crypto.encrypt_value("v", Secret("demo"), [None, "n"])
    got = [r[0] for r in df.select(tok).collect()]
    assert got == [t for _, _, t in DEMO_VECTORS]


def test_compat_vectors_secret_only(spark):
    df = spark.createDataFrame([(v,) for v, _ in ACCOUNT_VECTORS], "v string")
    got = [r[0] for r in df.select(crypto.encrypt_value("v", Secret("secret-key"), [None])).collect()]
    assert got == [t for _, t in ACCOUNT_VECTORS]


def test_round_trip_and_nulls(spark):
    rows = [("a",), ("",), (None,), ("ü" * 40,), ("0123456789abcdef",), ("x" * 33,)]
    df = spark.createDataFrame(rows, "v string").withColumn("n", F.lit("ctx, with comma"))
    for mode in (COMPAT, GCM):
        enc = df.select("v", "n", crypto.encrypt_value("v", Secret("s3"), [None, "n"], mode).alias("t"))
        dec = enc.select("v", crypto.decrypt_value("t", Secret("s3"), [None, "n"], mode).alias("d"))
        assert all(r["v"] == r["d"] for r in dec.collect())


def test_token_has_no_line_breaks_and_expected_length(spark):
    df = spark.createDataFrame([("x" * n,) for n in range(0, 70)], "v string")
    out = df.select(
        crypto.encrypt_value("v", Secret("k"), [None]).alias("t"),
        crypto.compat_token_length(F.octet_length("v")).alias("len"),
    ).collect()
    assert all("\r" not in r["t"] and "\n" not in r["t"] and len(r["t"]) == r["len"] for r in out)


def test_null_context_gives_null_key(spark):
    df = spark.createDataFrame([("v", None)], "v string, n string")
    assert df.select(crypto.derive_row_key(Secret("k"), [None, "n"])).first()[0] is None


def test_numeric_secret_is_unquoted(spark):
    df = spark.createDataFrame([("v",)], "v string")
    as_number = df.select(crypto.encrypt_value("v", Secret("123", "number"), [None])).first()[0]
    as_text = df.select(crypto.encrypt_value("v", Secret("123", "text"), [None])).first()[0]
    assert as_number != as_text


def test_gcm_key_differs_from_compat_key(spark):
    df = spark.createDataFrame([("n",)], "n string")
    compat = df.select(F.hex(crypto.derive_row_key(Secret("k"), [None, "n"], COMPAT))).first()[0]
    gcm = df.select(F.hex(crypto.derive_row_key(Secret("k"), [None, "n"], GCM))).first()[0]
    assert not gcm.startswith(compat)


def test_compat_tokens_decrypt_without_secret(spark):
    df = spark.createDataFrame([("1234",)], "v string")
    t = df.select(crypto.encrypt_value("v", Secret("other"), [None]).alias("t"))
    assert t.select(crypto.decrypt_with_embedded_key("t")).first()[0] == "1234"


def test_secret_not_in_printed_plan(spark, capsys):
    secret = "sk-not-to-be-printed-0042"  # a made-up secret for the test
    df = spark.createDataFrame([("v", "n")], "v string, n string")
    enc = df.select(crypto.encrypt_value("v", Secret(secret), [None, "n"]).alias("t"))
    enc.explain("extended")
    enc.explain("formatted")
    text = capsys.readouterr().out
    assert secret not in text
    assert secret.encode().hex().upper() not in text
    assert "redacted" in text


def test_wrong_token_fails(spark):
    df = spark.createDataFrame([("AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA=",)], "t string")
    with pytest.raises(Exception):
        df.select(crypto.decrypt_value("t", Secret("k"), [None])).collect()


def test_well_formed_tokens(spark):
    cases = [
        ("Z4EGoStSAcNbT6wg7ZD7kRhIkywtprWJvRq98Z3uqY0=", True),
        ("Z4EGoStSAcNbT6wg7ZD7kRhIkywtprWJvRq98Z3uqY0", False),
        ("Z4EGoStSAcNbT6wg7ZD7kRhI ywtprWJvRq98Z3uqY0=", False),
        ("AAAAAAAAAAAAAAAAAAAAAA==", False),
        ("", False),
    ]
    df = spark.createDataFrame(cases, "t string, ok boolean")
    got = df.select("ok", crypto.is_well_formed_token("t").alias("g")).collect()
    assert all(r["ok"] == r["g"] for r in got)
