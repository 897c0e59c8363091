"""Column protection over landed rows: keys, tokens, policies and audits.

All work is row-local projections (AES and SHA-256 are JVM built-ins inside
whole-stage code generation), so these plans scan once; an input with fewer
splits than cores is first spread over all cores, since the work is CPU-bound.
Secrets come from ``job_specs`` and only ever enter plans as redacted binary
literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import crypto
from ..operators.policy import Policy, encryptable, encrypt_table as apply_policy, rotate_secret as rotate
from ..operators.policy import decrypt_table as invert_policy, unencryptable
from ..operators.policy import split_context
from ..plans.spec import load_secret, load_spec
from ..tables import read_table, spec_rows

DEFAULT_SPEC = 1
CARD_CONTEXT = (None, "full_name")  # the secret, then full_name
ACCOUNT_POLICY = Policy.of([("bank", "key"), ("identification_card", "key, full_name")])


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subject_rows")


def encrypt_column(spark: SparkSession, root: str) -> DataFrame:
    """identification_card tokens keyed on the secret and full_name."""
    secret = load_secret(spark, root, DEFAULT_SPEC)
    rows = _rows(spark, root)
    keep = ~(F.col("identification_card").isNotNull() & F.col("full_name").isNull())
    token = crypto.encrypt_value("identification_card", secret, CARD_CONTEXT)
    return rows.where(keep).select("file_id", "line_no", token.alias("identification_card"))


def derive_row_key(spark: SparkSession, root: str) -> DataFrame:
    """The 128-bit row key as 32 lower-case hex digits."""
    secret = load_secret(spark, root, DEFAULT_SPEC)
    key = crypto.derive_row_key(secret, CARD_CONTEXT)
    return _rows(spark, root).select("file_id", "line_no", F.lower(F.hex(key)).alias("key_hex"))


DERIVE_ROW_KEY_SQL = """
WITH s AS (
  SELECT CASE WHEN secret_kind = 'number' THEN secret ELSE '"' || secret || '"' END AS s
  FROM job_specs WHERE spec_id = 1
)
SELECT r.file_id, r.line_no, substr(sha256(s.s || replace(s.s || r.full_name, ',', '')), 1, 32) AS key_hex
FROM subject_rows r CROSS JOIN s
"""


def decrypt_column(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of identification_card decrypted again with the same context.

    The token is built next to its row's full_name in the same projection, so
    no join back to the source (and no duplication of repeated lines) occurs.
    """
    secret = load_secret(spark, root, DEFAULT_SPEC)
    rows = _rows(spark, root)
    keep = ~(F.col("identification_card").isNotNull() & F.col("full_name").isNull())
    built = rows.where(keep).select(
        "file_id",
        "line_no",
        "full_name",
        crypto.encrypt_value("identification_card", secret, CARD_CONTEXT).alias("token"),
    )
    return built.select(
        "file_id",
        "line_no",
        crypto.decrypt_value("token", secret, CARD_CONTEXT).alias("identification_card"),
    )


DECRYPT_COLUMN_SQL = """
SELECT file_id, line_no, identification_card FROM subject_rows
WHERE NOT (identification_card IS NOT NULL AND full_name IS NULL)
"""


def encrypt_table(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with spec 1's policy applied in rule order."""
    spec = load_spec(spark, root, DEFAULT_SPEC)
    return apply_policy(_rows(spark, root), spec.policy, spec.secret)


CHAINED_POLICY = Policy.of(
    [("full_name", "key"), ("identification_card", "key, full_name"), ("bank", "key")]
)


def decrypt_table(spark: SparkSession, root: str) -> DataFrame:
    """Encrypt with a chained policy (one context is another rule's token),
    then decrypt in reverse order; rows equal their inputs."""
    secret = load_secret(spark, root, DEFAULT_SPEC)
    encrypted = apply_policy(_rows(spark, root), CHAINED_POLICY, secret)
    return invert_policy(encrypted, CHAINED_POLICY, secret)


DECRYPT_TABLE_SQL = """
SELECT * FROM subject_rows
WHERE NOT (identification_card IS NOT NULL AND full_name IS NULL)
"""


def rotate_secret(spark: SparkSession, root: str, new_spec: int = 13) -> DataFrame:
    """Tokens moved from spec 1's secret to another spec's secret."""
    old = load_secret(spark, root, DEFAULT_SPEC)
    new = load_secret(spark, root, new_spec)
    encrypted = apply_policy(_rows(spark, root), ACCOUNT_POLICY, old)
    rotated = rotate(encrypted, ACCOUNT_POLICY, old, new)
    return rotated.select("file_id", "line_no", "identification_card", "bank")


def compat_token_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How many compat tokens give up their clear value with no secret at all."""
    spec = load_spec(spark, root, DEFAULT_SPEC)
    rows = _rows(spark, root).where(encryptable(spec.policy))
    targets = [r.target for r in spec.policy.once.rules]
    clear = rows.select(*[F.col(t).alias(f"clear_{t}") for t in targets], *rows.columns)
    enc = apply_policy(clear, spec.policy, spec.secret)
    aggs = []
    for t in targets:
        exposed = crypto.decrypt_with_embedded_key(t) == F.col(f"clear_{t}")
        aggs += [F.count(t).alias(f"tokens_{t}"), F.count_if(exposed).alias(f"exposed_{t}")]
    counts = enc.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(t).alias("column_name"),
                F.col(f"tokens_{t}").alias("tokens"),
                F.col(f"exposed_{t}").alias("exposed"),
            )
            for t in targets
        ]
    )
    return counts.select(F.inline(per_column))


COMPAT_TOKEN_EXPOSURE_SQL = """
WITH ok AS (
  SELECT * FROM subject_rows WHERE NOT (identification_card IS NOT NULL AND full_name IS NULL)
)
SELECT 'bank' AS column_name, count(bank) AS tokens, count(bank) AS exposed FROM ok
UNION ALL
SELECT 'identification_card', count(identification_card), count(identification_card) FROM ok
"""


def quarantined_rows(rows: DataFrame, policy: Policy) -> DataFrame:
    """One row per input row and failing rule, naming the first NULL context."""
    return rows.select("file_id", "line_no", F.explode(unencryptable(policy)).alias("q")).select(
        "file_id", "line_no", "q.target_column", "q.null_column"
    )


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    spec = load_spec(spark, root, DEFAULT_SPEC)
    return quarantined_rows(spec_rows(spark, root, DEFAULT_SPEC), spec.policy)


QUARANTINE_BAD_ROWS_SQL = """
SELECT s.file_id, s.line_no, 'identification_card' AS target_column, 'full_name' AS null_column
FROM subject_rows s
WHERE s.file_id IN (SELECT file_id FROM landing_files WHERE spec_id = 1)
  AND s.identification_card IS NOT NULL AND s.full_name IS NULL
"""


def audit_tokens(df: DataFrame, columns: list[str]) -> DataFrame:
    """Token counts, malformed tokens and the longest token per column."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"tokens_{c}"),
            F.count_if(F.col(c).isNotNull() & ~crypto.is_well_formed_token(c)).alias(f"bad_{c}"),
            F.max(F.char_length(c)).cast("int").alias(f"max_{c}"),
        ]
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"tokens_{c}").alias("tokens"),
                F.col(f"bad_{c}").alias("malformed"),
                F.col(f"max_{c}").alias("max_length"),
            )
            for c in columns
        ]
    )
    return df.agg(*aggs).select(F.inline(per_column))


def token_format_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit_tokens(read_table(spark, root, "target_rows"), ["identification_card", "bank"])


TOKEN_FORMAT_AUDIT_SQL = """
WITH v AS (
  UNPIVOT (SELECT identification_card, bank FROM target_rows)
  ON identification_card, bank INTO NAME column_name VALUE token
), checked AS (
  SELECT column_name, token,
         NOT (regexp_full_match(token, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
              AND length(token) % 4 = 0
              AND (length(token) // 4) * 3 - (length(token) - length(rtrim(token, '='))) >= 32
              AND ((length(token) // 4) * 3 - (length(token) - length(rtrim(token, '=')))) % 16 = 0
         ) AS bad
  FROM v
)
SELECT c.column_name, count(j.token) AS tokens, count(*) FILTER (WHERE j.bad) AS malformed,
       CAST(max(length(j.token)) AS INTEGER) AS max_length
FROM (VALUES ('identification_card'), ('bank')) c(column_name)
LEFT JOIN checked j ON j.column_name = c.column_name
GROUP BY c.column_name
"""


def quarantine_forecast(spark: SparkSession, root: str) -> DataFrame:
    """For every spec, rule and first NULL context column: how many landed
    rows (and files) the rule would set aside, before any run.

    One scan of the landed rows serves all specs: each row carries its spec
    (from the file list) and is checked only against that spec's rules, so
    the cost does not grow with the number of specs.  Rules naming a column
    the input does not have are left out (validation rejects them anyway).
    """
    rules = (
        read_table(spark, root, "encryption_rules")
        .dropDuplicates(["spec_id", "rule_no"])
        .select("spec_id", "rule_no", "target_column", "context")
        .collect()
    )
    rows = read_table(spark, root, "subject_rows")
    files = read_table(spark, root, "landing_files").select("file_id", "spec_id")
    tagged = rows.join(files, "file_id")
    checks = []
    for r in sorted(rules, key=lambda x: (x["spec_id"], x["rule_no"])):
        ctx = [c for c in split_context(r["context"]) if c != crypto.SECRET_NAME]
        if r["target_column"] not in rows.columns or any(c not in rows.columns for c in ctx) or not ctx:
            continue
        first_null = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ctx])
        hit = (F.col("spec_id") == r["spec_id"]) & F.col(r["target_column"]).isNotNull() & first_null.isNotNull()
        checks.append(F.when(hit, F.struct(F.lit(r["target_column"]).alias("target_column"), first_null.alias("null_column"))))
    if not checks:
        empty = "spec_id int, target_column string, null_column string, rows bigint, files bigint"
        return spark.createDataFrame([], empty)
    flagged = tagged.select("spec_id", "file_id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("q"))
    return flagged.groupBy("spec_id", "q.target_column", "q.null_column").agg(
        F.count("*").alias("rows"), F.count_distinct("file_id").alias("files")
    )
