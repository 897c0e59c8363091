"""Declarative job specs: loading, policy parsing, column mapping and checks.

A job spec is one row of ``job_specs`` plus its ``encryption_rules`` and
``column_mappings`` rows.  The table-wide reports (``parse_policy``,
``resolve_column_mapping``, ``validate_job_spec``) are DataFrame plans over the
three configuration tables; a single run loads its own spec's rows, which are a
few dozen values of configuration, onto the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import PERSON_COLUMNS
from ..functions.crypto import SECRET_NAME, Secret
from ..functions.text import last_extension
from ..operators.columns import resolve_renames
from ..operators.policy import CONTEXT_SEPARATOR, Policy, Rule, split_context
from ..tables import read_table

TARGET_TYPES = ("rdbms", "ftpserver", "kafka")
INPUT_EXTENSIONS = ("csv", "json", "txt", "zip")
OUTPUT_EXTENSIONS = ("csv", "json", "txt")


class SpecError(ValueError):
    """A job spec that must not run."""


@dataclass
class JobSpec:
    spec_id: int
    spec_name: str
    target_type: str
    input_name: str
    secret: Secret = field(repr=False)
    backup_path: str
    export_file_name: str
    rdbms: dict | None
    ftp: dict | None
    kafka: dict | None
    policy: Policy
    mapping: list[tuple[int, str, str | None]]

    @property
    def target(self) -> str:
        return self.target_type.lower()

    def output_columns(self, columns=PERSON_COLUMNS) -> list[str]:
        return resolve_renames(list(columns), self.mapping)

    def backup_file(self, run_id: int) -> str:
        return self.backup_path + self.export_file_name.replace("%s", str(run_id))

    def problems(self, columns=PERSON_COLUMNS) -> list[str]:
        """Sorted problem codes of this spec, from its configuration alone
        (the same rules :func:`spec_problems` applies to the whole table)."""
        codes = set(self.policy.problems(columns))
        config = {"rdbms": self.rdbms, "ftpserver": self.ftp, "kafka": self.kafka}
        if self.target not in TARGET_TYPES:
            codes.add("unknown_target_type")
        elif config[self.target] is None:
            codes.add("missing_target_config")
        base = self.input_name.rsplit("/", 1)[-1]
        if (base.rsplit(".", 1)[-1].lower() if "." in base else "") not in INPUT_EXTENSIONS:
            codes.add("bad_input_extension")
        outputs = self.output_columns(columns)
        if len({o.lower() for o in outputs}) < len(outputs):
            codes.add("name_collision")
        if self.ftp is not None:
            if (self.ftp.get("extension") or "").lower() not in OUTPUT_EXTENSIONS:
                codes.add("bad_output_extension")
            cap = self.ftp.get("number_file") if self.ftp.get("split_type") == "numberFile" else self.ftp.get("max_lines")
            if (cap or 0) < 1:
                codes.add("bad_split")
        if self.kafka is not None and self.kafka.get("key_column") not in outputs:
            codes.add("missing_key_column")
        return sorted(codes)

    def faults(self, columns=PERSON_COLUMNS) -> list[str]:
        """The problems that keep this spec from delivering right data.  A rule
        listed again with the same context is reported as a problem, but it is
        applied once and so does no harm."""
        return replace(self, policy=self.policy.once).problems(columns)


def _config_rows(spark: SparkSession, root: str, table: str, spec_id: int) -> list[dict]:
    """One spec's rows of a configuration table (a plain filtered scan)."""
    rows = read_table(spark, root, table).where(F.col("spec_id") == spec_id).collect()
    return [r.asDict(recursive=True) for r in rows]


def _first_per(rows: list[dict], key: str) -> list[dict]:
    """Rows equal in ``key`` are copies: keep one of each, ordered by ``key``."""
    seen: dict = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return [seen[k] for k in sorted(seen)]


def load_spec(spark: SparkSession, root: str, spec_id: int) -> JobSpec:
    """Collect one spec's configuration rows (bounded: one spec)."""
    specs = _config_rows(spark, root, "job_specs", spec_id)
    if not specs:
        raise SpecError(f"no job spec {spec_id}")
    r = specs[0]
    rules = _first_per(_config_rows(spark, root, "encryption_rules", spec_id), "rule_no")
    maps = _first_per(_config_rows(spark, root, "column_mappings", spec_id), "ordinal")
    return JobSpec(
        spec_id=r["spec_id"],
        spec_name=r["spec_name"],
        target_type=r["target_type"],
        input_name=r["input_name"],
        secret=Secret(r["secret"], r["secret_kind"]),
        backup_path=r["backup_path"],
        export_file_name=r["export_file_name"],
        rdbms=r["rdbms"],
        ftp=r["ftp"],
        kafka=r["kafka"],
        policy=Policy(tuple(Rule(x["target_column"], split_context(x["context"])) for x in rules)),
        mapping=[(m["ordinal"], m["source_column"], m["target_column"]) for m in maps],
    )


def _first_name(value) -> str | None:
    """A mapping target as written: a name, or a list whose first name counts."""
    if isinstance(value, (list, tuple)):
        return value[0] if value else None
    return value


def spec_from_mapping(job, spec_id: int = 0, target_type: str | None = None) -> JobSpec:
    """A job spec from a job file's mapping (what ``yaml.safe_load`` returns).

    Sections: ``encryption`` (``key``, ``columns``: target -> context list),
    ``mappingColumn`` (old -> new, optional), ``storage`` (``nameFile``, the
    input), ``backup`` (``pathFileExport``, ``exportFileName``), ``target``
    (``type``), and ``RDBMSConfig`` / ``FTPConfig`` / ``KafkaConfig``.  A
    numeric ``key`` is a numeric secret.  Credentials and hosts stay in the
    mapping for :func:`tokenferry.plans.delivery.live_destinations`.
    """
    enc = job["encryption"]
    key = enc["key"]
    numeric = isinstance(key, (int, float)) and not isinstance(key, bool)
    secret = Secret(str(key), "number") if numeric else Secret(str(key), "text")
    columns = enc.get("columns") or {}
    policy = Policy(tuple(Rule(t, split_context(str(c))) for t, c in columns.items()))
    mapping = [(i, src, _first_name(dst)) for i, (src, dst) in enumerate((job.get("mappingColumn") or {}).items())]
    backup = job["backup"]
    kind = target_type or (job.get("target") or {}).get("type") or ""
    r, f, k = job.get("RDBMSConfig"), job.get("FTPConfig"), job.get("KafkaConfig")
    return JobSpec(
        spec_id=spec_id,
        spec_name=str(job.get("name", f"job_{spec_id}")),
        target_type=kind,
        input_name=job["storage"]["nameFile"],
        secret=secret,
        backup_path=backup["pathFileExport"],
        export_file_name=backup["exportFileName"],
        rdbms=None if r is None else {"jdbc_url": r.get("jdbcUrl"), "table": r.get("table"), "pre_sql": r.get("preSql")},
        ftp=None
        if f is None
        else {
            "split_type": f.get("type"),
            "number_file": f.get("numberFile"),
            "max_lines": f.get("maxLines"),
            "path_upload": f.get("pathFileUpload"),
            "name_upload": f.get("nameFileUpload"),
            "extension": f.get("extension"),
            "compression": f.get("compression"),
            "delimiter": f.get("delimiter"),
        },
        kafka=None
        if k is None
        else {
            "topic": k.get("topic"),
            "ack": k.get("ack"),
            "delimiter": k.get("delimiter"),
            "target_name": k.get("targetName"),
            "key_column": k.get("keyColumn", "uuid"),
        },
        policy=policy,
        mapping=mapping,
    )


def load_secret(spark: SparkSession, root: str, spec_id: int) -> Secret:
    row = (
        read_table(spark, root, "job_specs")
        .where(F.col("spec_id") == spec_id)
        .select("secret", "secret_kind")
        .collect()
    )
    if not row:
        raise SpecError(f"no job spec {spec_id}")
    return Secret(row[0]["secret"], row[0]["secret_kind"])


# ---------------------------------------------------------------- table reports


def parsed_policies(rules: DataFrame) -> DataFrame:
    """Raw rules as ordered (target, context list) pairs; one row per rule."""
    ctx = F.split(F.col("context"), CONTEXT_SEPARATOR, -1)
    return (
        rules.dropDuplicates(["spec_id", "rule_no"])
        .select(
            "spec_id",
            "rule_no",
            "target_column",
            ctx.alias("context_columns"),
            F.array_contains(ctx, SECRET_NAME).alias("uses_secret"),
        )
    )


def parse_policy(spark: SparkSession, root: str) -> DataFrame:
    return parsed_policies(read_table(spark, root, "encryption_rules"))


PARSE_POLICY_SQL = """
SELECT spec_id, rule_no, target_column,
       string_split(context, ', ') AS context_columns,
       list_contains(string_split(context, ', '), 'key') AS uses_secret
FROM encryption_rules
"""


def _input_positions(specs: DataFrame) -> DataFrame:
    cols = F.array(*[F.lit(c) for c in PERSON_COLUMNS])
    return specs.select("spec_id", F.posexplode(cols).alias("pos", "input_name")).select(
        "spec_id", (F.col("pos") + 1).cast("int").alias("position"), "input_name"
    )


def resolved_mappings(specs: DataFrame, mappings: DataFrame) -> DataFrame:
    """Effective output name of every input column of every spec."""
    valid = (
        F.col("source_column").isNotNull()
        & F.col("target_column").isNotNull()
        & (F.lower("source_column") != SECRET_NAME)
        & (F.lower("target_column") != SECRET_NAME)
    )
    first = (
        mappings.where(valid)
        .groupBy("spec_id", F.lower("source_column").alias("source_key"))
        .agg(F.min_by("target_column", "ordinal").alias("target"))
    )
    cols = _input_positions(specs)
    joined = cols.join(
        first,
        (cols.spec_id == first.spec_id) & (F.lower(cols.input_name) == first.source_key),
        "left",
    )
    out = F.coalesce(F.col("target"), F.col("input_name"))
    return joined.select(
        cols.spec_id,
        "position",
        "input_name",
        out.alias("output_name"),
        (out != F.col("input_name")).alias("renamed"),
    )


def resolve_column_mapping(spark: SparkSession, root: str) -> DataFrame:
    return resolved_mappings(read_table(spark, root, "job_specs"), read_table(spark, root, "column_mappings"))


RESOLVE_COLUMN_MAPPING_SQL = """
WITH cols AS (
  SELECT s.spec_id, c.position, c.input_name
  FROM job_specs s,
       (VALUES (1, 'uuid'), (2, 'full_name'), (3, 'identification_card'), (4, 'birthdate'),
               (5, 'bank'), (6, 'phone'), (7, 'email'), (8, 'address')) c(position, input_name)
), first AS (
  SELECT spec_id, lower(source_column) AS source_key, arg_min(target_column, ordinal) AS target
  FROM column_mappings
  WHERE source_column IS NOT NULL AND target_column IS NOT NULL
    AND lower(source_column) <> 'key' AND lower(target_column) <> 'key'
  GROUP BY spec_id, lower(source_column)
), joined AS (
  SELECT c.spec_id, c.position, c.input_name,
         coalesce(f.target, c.input_name) AS output_name
  FROM cols c LEFT JOIN first f ON c.spec_id = f.spec_id AND lower(c.input_name) = f.source_key
)
SELECT spec_id, CAST(position AS INTEGER) AS position, input_name, output_name,
       output_name <> input_name AS renamed
FROM joined
"""


def spec_problems(specs: DataFrame, rules: DataFrame, mappings: DataFrame) -> DataFrame:
    """One row per spec with the sorted distinct codes of what would make a
    run fail or deliver wrong data; ``valid`` when there are none."""
    inputs = F.array(*[F.lit(c) for c in PERSON_COLUMNS])
    pol = parsed_policies(rules)
    rule_flags = pol.select(
        "spec_id",
        "target_column",
        (
            ~F.array_contains(inputs, F.col("target_column"))
            | F.exists(
                "context_columns",
                lambda x: (x != F.lit(SECRET_NAME)) & ~F.array_contains(inputs, x),
            )
        ).alias("unknown"),
        F.array_contains("context_columns", F.col("target_column")).alias("self"),
    )
    per_target = rule_flags.groupBy("spec_id", "target_column").agg(
        F.count("*").alias("n"), F.max("unknown").alias("unknown"), F.max("self").alias("self")
    )
    rule_problems = per_target.groupBy("spec_id").agg(
        F.max("unknown").alias("unknown_column"),
        F.max("self").alias("self_context"),
        F.max(F.col("n") > 1).alias("duplicate_rule"),
    )
    outputs = resolved_mappings(specs, mappings)
    out_problems = outputs.groupBy("spec_id").agg(
        (F.count_distinct(F.lower("output_name")) < F.count("*")).alias("name_collision"),
        F.collect_list("output_name").alias("output_names"),
    )
    s = specs.join(rule_problems, "spec_id", "left").join(out_problems, "spec_id", "left")
    tt = F.lower("target_type")
    ftp, kafka, rdbms = F.col("ftp"), F.col("kafka"), F.col("rdbms")
    split_bad = F.when(
        ftp.isNull(), F.lit(False)
    ).when(
        ftp["split_type"] == F.lit("numberFile"), F.coalesce(ftp["number_file"], F.lit(0)) < 1
    ).otherwise(F.coalesce(ftp["max_lines"], F.lit(0)) < 1)

    def code(cond: Column, name: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))

    codes = F.array(
        code(~tt.isin(*TARGET_TYPES), "unknown_target_type"),
        code(
            ((tt == "rdbms") & rdbms.isNull())
            | ((tt == "ftpserver") & ftp.isNull())
            | ((tt == "kafka") & kafka.isNull()),
            "missing_target_config",
        ),
        code(~last_extension("input_name").isin(*INPUT_EXTENSIONS), "bad_input_extension"),
        code(F.col("unknown_column"), "unknown_column"),
        code(F.col("self_context"), "self_context"),
        code(F.col("duplicate_rule"), "duplicate_rule"),
        code(F.col("name_collision"), "name_collision"),
        code(ftp.isNotNull() & ~F.coalesce(F.lower(ftp["extension"]), F.lit("")).isin(*OUTPUT_EXTENSIONS), "bad_output_extension"),
        code(split_bad, "bad_split"),
        code(
            kafka.isNotNull()
            & ~F.coalesce(F.array_contains("output_names", kafka["key_column"]), F.lit(False)),
            "missing_key_column",
        ),
    )
    problems = F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    return s.select(
        "spec_id",
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


def validate_job_spec(spark: SparkSession, root: str) -> DataFrame:
    return spec_problems(
        read_table(spark, root, "job_specs"),
        read_table(spark, root, "encryption_rules"),
        read_table(spark, root, "column_mappings"),
    )


def require_valid(spark: SparkSession, root: str, spec_id: int) -> JobSpec:
    """Load one spec and reject it, before any landed data is read, when its
    configuration has faults."""
    spec = load_spec(spark, root, spec_id)
    problems = spec.faults()
    if problems:
        raise SpecError(f"job spec {spec_id} rejected: {', '.join(problems)}")
    return spec
