"""Run one job file: ``python -m tokenferry job.yaml --storage-root DIR``.

The job file is read with PyYAML; its input is read, encrypted, renamed,
backed up under the storage root and delivered through the connection
settings the file holds.  The session comes from the environment (for
example ``spark-submit``).  A failed run exits with status 1.
"""

from __future__ import annotations

import argparse
import sys

import yaml
from pyspark.sql import SparkSession

from .functions.crypto import COMPAT, MODES
from .plans.delivery import Destinations, RunFailed, folder_destinations, provision_job_file
from .plans.spec import SpecError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenferry", description=__doc__.splitlines()[0])
    parser.add_argument("job_file", help="YAML job file")
    parser.add_argument("--storage-root", required=True, help="folder that backup paths are placed under")
    parser.add_argument("--mode", choices=MODES, default=COMPAT, help="token format")
    parser.add_argument("--dry-run", metavar="DIR", help="deliver into folder-backed targets under DIR instead")
    args = parser.parse_args(argv)
    with open(args.job_file, encoding="utf-8") as fh:
        job = yaml.safe_load(fh)
    spark = SparkSession.builder.appName("tokenferry").getOrCreate()
    try:
        dest = None
        if args.dry_run:
            dest = folder_destinations(args.dry_run)
            dest = Destinations(args.storage_root, dest.table, dest.topic, dest.endpoint)
        report = provision_job_file(spark, job, dest, storage_root=args.storage_root, mode=args.mode)
    except (SpecError, RunFailed) as exc:
        print(f"run failed: {exc}", file=sys.stderr)
        return 1
    print(
        f"run {report.run_id}: {report.rows_delivered} rows delivered, "
        f"{report.rows_quarantined} quarantined, backup {report.backup}"
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
