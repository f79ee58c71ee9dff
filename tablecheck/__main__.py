"""Command line: validate uploaded plan files, a CSV file, or publish a run's per-plan verdicts.

    python -m tablecheck validate-files FOLDER [--file-id N] [--out PATH]
    python -m tablecheck report-files FOLDER [--file-id N] [--out PATH]
    python -m tablecheck validate-csv FILE.csv FOLDER [--out PATH]
    python -m tablecheck publish-audit FOLDER RUN_ID [--audit PATH]

FOLDER holds the tables as ``<name>.parquet``. Verdicts are printed; with
``--out`` they are also written as Parquet. ``validate-csv`` also prints the
points taken off and every failing row with its reasons. ``report-files`` prints
every issue found in the uploaded files instead of their verdicts. Both commands
on uploaded files go on past those that cannot be read and exit with status 1 only
when no file could be read; ``validate-csv`` exits 1 when the file is missing or empty.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _show(df):
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def validate_files(spark: SparkSession, folder: str, file_id: int | None, out: str | None) -> int:
    from tablecheck.plans.uploads import validate_plan_files

    verdicts = validate_plan_files(spark, folder, file_id)
    if out:
        verdicts.write.mode("errorifexists").parquet(out)
        verdicts = spark.read.parquet(out)
    _show(verdicts.orderBy("file_id", "step"))
    readable = verdicts.where(F.col("step") > 0).select("file_id").distinct().count()
    return 0 if readable > 0 else 1


def report_files(spark: SparkSession, folder: str, file_id: int | None, out: str | None) -> int:
    from tablecheck.plans.uploads import ParsedFiles, plan_file_report

    report = plan_file_report(spark, folder, file_id)
    if out:
        report.write.mode("errorifexists").parquet(out)
        report = spark.read.parquet(out)
    _show(report.orderBy("file_id", "step", "record_no", "item"))
    return 1 if ParsedFiles(spark, folder, file_id).headers.isEmpty() else 0


def validate_csv(spark: SparkSession, path: str, folder: str, out: str | None = None) -> int:
    from tablecheck.plans.quality import QualityReport, row_reasons
    from tablecheck.plans.stories import plain_spec
    from tablecheck.sources.csv_files import EmptyInputError, infer_types, read_csv

    try:
        df = infer_types(read_csv(spark, path))
    except (FileNotFoundError, EmptyInputError) as e:
        print(f"cannot read {path}: {type(e).__name__}", file=sys.stderr)
        return 1
    spec = plain_spec(spark, folder)
    report = QualityReport(df, [spec], df.columns)
    failing = row_reasons(df, spec, df.columns).where(F.size("reasons") > 0)
    for name, part in (("verdicts", report.verdicts()), ("deductions", report.deductions()), ("failing_rows", failing)):
        if out:
            part.write.mode("errorifexists").parquet(f"{out}/{name}")
            part = spark.read.parquet(f"{out}/{name}")
        print(f"# {name}: " + ", ".join(part.columns))
        _show(part)
    return 0


def publish_audit(spark: SparkSession, folder: str, run_id: str, audit: str | None) -> int:
    from tablecheck.plans.stories import publish_audit_report

    rows = publish_audit_report(spark, folder, run_id, audit)
    print(f"run {run_id}: {rows.count()} verdict rows")
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablecheck")
    sub = parser.add_subparsers(dest="cmd", required=True)
    for name in ("validate-files", "report-files"):
        a = sub.add_parser(name)
        a.add_argument("folder")
        a.add_argument("--file-id", type=int)
        a.add_argument("--out")
    b = sub.add_parser("validate-csv")
    b.add_argument("path")
    b.add_argument("folder")
    b.add_argument("--out")
    c = sub.add_parser("publish-audit")
    c.add_argument("folder")
    c.add_argument("run_id")
    c.add_argument("--audit")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tablecheck-{args.cmd}").getOrCreate()
    if args.cmd == "validate-files":
        return validate_files(spark, args.folder, args.file_id, args.out)
    if args.cmd == "report-files":
        return report_files(spark, args.folder, args.file_id, args.out)
    if args.cmd == "validate-csv":
        return validate_csv(spark, args.path, args.folder, args.out)
    return publish_audit(spark, args.folder, args.run_id, args.audit)


if __name__ == "__main__":
    sys.exit(main())
