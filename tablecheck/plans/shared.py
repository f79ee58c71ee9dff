"""Checks on shared tables: repeated keys in line items, out-of-range event values, a CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.sources.tables import load_table


def lineitem_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (l_orderkey, l_linenumber) keys, most frequent first."""
    from tablecheck.operators.duplicates import duplicate_key_counts

    li = load_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber")
    return duplicate_key_counts(li, ["l_orderkey", "l_linenumber"], "n")


def events_value_checks(spark: SparkSession, folder: str, lo: float = 0.5, hi: float = 100.0) -> DataFrame:
    """Events whose value is present and outside [lo, hi]; missing values pass."""
    from tablecheck.operators.findings import range_violations

    ev = load_table(spark, folder, "events").select("event_id", "value")
    return range_violations(ev, "value", lo, hi).select("event_id", "value", (F.col("value") > hi).alias("above"))


def documents_csv_round_trip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write documents as headed CSV to a fresh folder and read them back with the plan-file rules."""
    from tablecheck.sources.csv_files import read_csv, write_csv_files
    from tablecheck.sources.storage import new_output_dir

    path = out_path or new_output_dir(spark, "documents_csv")
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    write_csv_files(docs, path)
    back = read_csv(spark, path)
    return back.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang", "source")
