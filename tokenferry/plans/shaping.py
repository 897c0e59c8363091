"""Column shaping and profiling over landed person rows.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.  Profiles unpivot the eight person
columns into ``(column_name, value)`` pairs so one aggregation with map-side
partial aggregates serves every column, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import PERSON_COLUMNS
from ..functions.text import concat_columns as join_columns
from ..operators import columns as ops
from ..tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subject_rows")


def add_constant(spark: SparkSession, root: str) -> DataFrame:
    """Tag every landed row with its provisioning source and blank the email."""
    df = ops.add_constant(_rows(spark, root), "provision_source", "landing")
    return ops.add_constant(df, "email", None, "string")


ADD_CONSTANT_SQL = """
SELECT file_id, line_no, uuid, full_name, identification_card, birthdate, bank, phone,
       CAST(NULL AS VARCHAR) AS email, address, landed_at, 'landing' AS provision_source
FROM subject_rows
"""


def rename_columns(spark: SparkSession, root: str, spec_id: int = 3) -> DataFrame:
    """Landed rows renamed with one spec's raw mapping entries."""
    maps = (
        read_table(spark, root, "column_mappings")
        .where(F.col("spec_id") == spec_id)
        .select("ordinal", "source_column", "target_column")
        .collect()
    )
    return ops.rename_columns(_rows(spark, root), [tuple(m) for m in maps])


RENAME_COLUMNS_SQL = """
SELECT file_id, line_no, uuid AS bank, full_name, identification_card, birthdate,
       bank AS bank_token, phone, email, address, landed_at
FROM subject_rows
"""


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows without their working columns (``key`` is absent and ignored)."""
    return ops.drop_columns(_rows(spark, root), ["file_id", "line_no", "landed_at", "key"])


DROP_COLUMNS_SQL = """
SELECT uuid, full_name, identification_card, birthdate, bank, phone, email, address
FROM subject_rows
"""


def kafka_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed person columns shaped as topic messages keyed by uuid."""
    return ops.kafka_records(_rows(spark, root).select(*PERSON_COLUMNS), "uuid", ";")


KAFKA_RECORDS_SQL = """
SELECT uuid AS key,
       concat_ws(';', coalesce(uuid, ''), coalesce(full_name, ''), coalesce(identification_card, ''),
                 coalesce(birthdate, ''), coalesce(bank, ''), coalesce(phone, ''),
                 coalesce(email, ''), coalesce(address, '')) AS value
FROM subject_rows
"""


def delimited_lines(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """The eight person columns joined into one unquoted line per row, named
    by the joined header: the shape of text deliveries."""
    return ops.delimited_lines(_rows(spark, root).select(*PERSON_COLUMNS), delimiter)


DELIMITED_LINES_SQL = """
SELECT concat_ws(',', coalesce(uuid, ''), coalesce(full_name, ''), coalesce(identification_card, ''),
                 coalesce(birthdate, ''), coalesce(bank, ''), coalesce(phone, ''),
                 coalesce(email, ''), coalesce(address, ''))
       AS "uuid,full_name,identification_card,birthdate,bank,phone,email,address"
FROM subject_rows
"""


def concat_columns(spark: SparkSession, root: str) -> DataFrame:
    """uuid, full_name and bank joined by ', ' (NULL when any is NULL)."""
    return _rows(spark, root).select(
        "file_id", "line_no", join_columns(["uuid", "full_name", "bank"], ", ").alias("joined")
    )


CONCAT_COLUMNS_SQL = """
SELECT file_id, line_no, uuid || ', ' || full_name || ', ' || bank AS joined
FROM subject_rows
"""


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 landed rows by file and line."""
    return ops.preview(_rows(spark, root), ["file_id", "line_no"])


PREVIEW_SQL = """
SELECT * FROM subject_rows ORDER BY file_id, line_no LIMIT 20
"""


def _unpivot(df: DataFrame) -> DataFrame:
    return df.select(*PERSON_COLUMNS).unpivot([], list(PERSON_COLUMNS), "column_name", "value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Nulls, empties, distinct values and maximum lengths of each column."""
    return _unpivot(df).groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
        F.max(F.octet_length("value")).cast("int").alias("max_bytes"),
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_columns(_rows(spark, root))


COLUMN_PROFILE_SQL = """
WITH v AS (
  UNPIVOT (SELECT uuid, full_name, identification_card, birthdate, bank, phone, email, address
           FROM subject_rows)
  ON uuid, full_name, identification_card, birthdate, bank, phone, email, address
  INTO NAME column_name VALUE value
), rowcount AS (SELECT count(*) AS n FROM subject_rows)
SELECT c.column_name,
       (SELECT n FROM rowcount) AS rows,
       (SELECT n FROM rowcount) - count(v.value) AS nulls,
       count(*) FILTER (WHERE v.value = '') AS empties,
       count(DISTINCT v.value) AS distinct_values,
       CAST(max(length(v.value)) AS INTEGER) AS max_chars,
       CAST(max(strlen(v.value)) AS INTEGER) AS max_bytes
FROM (VALUES ('uuid'), ('full_name'), ('identification_card'), ('birthdate'), ('bank'),
             ('phone'), ('email'), ('address')) c(column_name)
LEFT JOIN v ON v.column_name = c.column_name
GROUP BY c.column_name
"""


def length_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of UTF-8 value lengths per
    column (rank error about ``1 / accuracy`` of the count)."""
    pairs = _unpivot(df).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.99], accuracy)
    return pairs.groupBy("column_name").agg(F.count("*").alias("non_null"), q.alias("q")).select(
        "column_name",
        "non_null",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p99"),
    )


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return length_quantiles(_rows(spark, root))
