"""Command-line jobs: land the catalog from CSV uploads, and report its quality.

    spark-submit run_job.py ingest --raw /data/raw --landing /data/landing
    spark-submit run_job.py report --landing /data/landing --report /data/landing/_validation/report
    python -m tidemark.jobs ingest --raw s3a://raw-bucket/uploads --landing s3a://lake/landing

A location is a folder, a file URI or ``s3a://<bucket>/<prefix>``.  A bucket
takes its store from ``OBJECT_STORE_ENDPOINT``, ``OBJECT_STORE_ACCESS_KEY``,
``OBJECT_STORE_SECRET_KEY`` and ``OBJECT_STORE_SECURE`` and is refused before
any data moves when one of the first three is missing.  No master is set here,
so whoever submits the job decides where executors run.  ``ingest`` exits
with status 1 at the first table that fails; ``report`` never fails on its
findings.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType

from tidemark.contracts import CATALOG, catalog
from tidemark.errors import LoadError
from tidemark.plans.ingest import ingest_catalog
from tidemark.plans.report import quality_report
from tidemark.sources.locations import Location, ObjectStore

_BUCKET_SCHEME = "s3a://"


def location_of(text: str, settings: Mapping[str, str | None] = os.environ) -> Location:
    """A folder, file URI or ``s3a://bucket/prefix`` as a ``Location``."""
    if text.startswith(_BUCKET_SCHEME):
        bucket, _, prefix = text[len(_BUCKET_SCHEME) :].partition("/")
        return Location.bucket(bucket, ObjectStore.from_mapping(settings), prefix=prefix)
    return Location.folder(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("--wide-ids", action="store_true", help="read ids as 64-bit integers instead of 32-bit")
    jobs = parser.add_subparsers(dest="job", required=True)
    ingest = jobs.add_parser("ingest", help="land every catalog table from <raw>/<file name> as Parquet")
    ingest.add_argument("--raw", required=True, help="folder, file URI or s3a://bucket/prefix of the CSV files")
    ingest.add_argument("--landing", required=True, help="landing location; tables go to <landing>/<table>")
    ingest.add_argument("--no-guard", action="store_true", help="skip the full parse before each overwrite")
    report = jobs.add_parser("report", help="write the quality report of the landed tables")
    report.add_argument("--landing", required=True, help="landing location the tables were landed to")
    report.add_argument("--report", help="report location (default <landing>/_validation/report)")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    contracts = catalog(LongType()) if args.wide_ids else CATALOG
    session = spark or SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    landing = location_of(args.landing)
    if args.job == "ingest":
        try:
            ingest_catalog(session, contracts, location_of(args.raw), landing, guard=not args.no_guard)
        except LoadError as error:
            print(f"ingest stopped: {error}", file=sys.stderr)
            return 1
        return 0
    report = location_of(args.report) if args.report else landing.child("_validation").child("report")
    quality_report(session, contracts, landing, report_path=report.connect(session).root)
    return 0


if __name__ == "__main__":
    sys.exit(main())
