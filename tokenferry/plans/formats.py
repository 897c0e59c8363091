"""Spec runs over landed inputs that aren't plain CSV: JSON lines with nested
fields, and archives of any mix.

The rows go through the same run as CSV rows do, so encryption, quarantine,
backup and delivery are the same.  What can't be read is quarantined with the
place it came from, and nothing of it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import PERSON_COLUMNS
from ..session import new_work_dir
from ..sources.archives import UNPARSED, member_lines, member_rows, zip_members
from ..sources.files import JSON_READ_OPTIONS
from ..sources.records import placed_members
from .delivery import Destinations, RunReport, folder_destinations, run_spec
from .landing import TEXT_DELIMITER, json_person_rows, lines_of
from .spec import JobSpec, require_valid

#: Columns of a delivery that keeps nested fields, in order.
NESTED_COLUMNS = ("uuid", "full_name", "identification_card", "birthdate", "bank", "contact", "tags", "address", "extra")


def nested_person_rows(lines: DataFrame) -> DataFrame:
    """JSON lines with ``contact``, ``tags`` and ``extra`` as the JSON text they came
    in, so that numbers and order survive whatever they hold."""
    options = dict(JSON_READ_OPTIONS)
    texts = F.from_json("value", "contact string, tags string, extra string", options)
    # A field that is itself a text loses its quotes above; its type tells it from a number or a list.
    typed = F.from_json("value", "extra variant", options)["extra"]
    raw = lines.select("*", F.inline(F.array(F.struct(texts.alias("_texts"), typed.alias("_extra")))))
    rows = json_person_rows(raw, ("file_id", "line_no", "_texts", "_extra"))
    good = F.col("corrupt_record").isNull()
    extra = F.when(F.schema_of_variant("_extra") == "STRING", F.to_json("_extra")).otherwise(F.col("_texts.extra"))
    nested = {"contact": F.col("_texts.contact"), "tags": F.col("_texts.tags"), "extra": extra}
    values = [F.when(good, nested[c]).alias(c) if c in nested else F.col(c) for c in NESTED_COLUMNS]
    return rows.select("file_id", "line_no", (~good).alias(UNPARSED), *values)


def provision_nested_json(spark: SparkSession, root: str) -> DataFrame:
    """Database spec 1 over all landed JSON-lines files, nested fields included;
    returns the rows the run appended."""
    work = new_work_dir(spark, "provision-nested")
    dest, spec = folder_destinations(work), require_valid(spark, root, 1)
    run_spec(spark, spec, nested_person_rows(lines_of(spark, root, "json")), dest, run_dir=f"{work}/run")
    return dest.table(spec).read(spark)


def archived_person_rows(spark: SparkSession, path: str) -> DataFrame:
    """Person rows of every CSV, JSON-lines and delimited text member of the archives
    under ``path``, at any depth.  Columns go by the names in each member's header."""
    members = zip_members(spark, path)
    lines = json_person_rows(member_lines(members, [".json"]), ("archive", "member"))
    parts = [
        member_rows(members, [".csv"], PERSON_COLUMNS),
        member_rows(members, [".txt"], PERSON_COLUMNS, TEXT_DELIMITER),
        lines.select("archive", "member", F.col("corrupt_record").isNotNull().alias(UNPARSED), *PERSON_COLUMNS),
    ]
    placed = [placed_members(p) for p in parts]
    return placed[0].unionByName(placed[1]).unionByName(placed[2])


def provision_archives(spark: SparkSession, spec: JobSpec, path: str, dest: Destinations, run_dir: str | None = None) -> RunReport:
    """Run a spec over the person rows of all archives under ``path``."""
    return run_spec(spark, spec, archived_person_rows(spark, path), dest, run_dir=run_dir)
