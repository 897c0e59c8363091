"""Replacing all rows of a target table in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .delivery import Destinations, RunFailed, RunReport, prepare
from .spec import JobSpec


def refresh(spark: SparkSession, spec: JobSpec, rows: DataFrame, dest: Destinations, run_id: int | None = None) -> tuple[RunReport, str]:
    """Make ``rows``, treated as ``spec`` says, the whole content of its table, and
    return the version they replaced, for ``use_version``.

    The new rows are backed up and written down completely before readers see any
    of them.  If that breaks off, the run fails and the table is as it was.
    """
    staged, report, _ = prepare(spark, spec, rows, dest, run_id)
    table = dest.table(spec)
    before = table.version(spark)
    try:
        table.replace(staged.delivered, f"refresh-{spec.spec_id}-{staged.run_id}")
    except Exception as exc:
        raise RunFailed(f"refresh by spec {spec.spec_id} failed: {exc}", report) from exc
    return report, before
