"""Read headed CSV files with the plan-file rules, infer column types, write CSV.

Reading: every column is text; a doubled quote is an escaped quote; fields
that equal a missing-value token become NULL. Quoted line breaks need
``multi_line=True``, which reads each file in one task, so large inputs should
be written as many bounded files (see :func:`write_csv_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.columns import qcol
from tablecheck.sources.csv_text import MISSING_TOKENS
from tablecheck.spec import DECIMAL_PATTERN


class EmptyInputError(ValueError):
    """The CSV input has no header."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(p))


def read_csv(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True, **options) -> DataFrame:
    """Headed CSV as string columns, missing-value tokens turned into NULL.

    Raises FileNotFoundError for a missing path and EmptyInputError for input without a header.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(path)
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if not df.columns:
        raise EmptyInputError(path)
    tokens = list(MISSING_TOKENS)
    return df.select(*[F.when(~qcol(c).isin(tokens), qcol(c)).alias(c) for c in df.columns])


def write_csv_files(df: DataFrame, path: str, max_records_per_file: int = 100_000) -> None:
    """Headed CSV: fields with a comma, quote, CR or LF are quoted with quotes doubled; NULL is an empty field.

    Files hold at most ``max_records_per_file`` rows, so a later multi-line read
    spreads over many tasks.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Type each text column as the plan-file reader does: bigint, double, boolean or string.

    One aggregate pass collects, per column, whether every value is an integer,
    a decimal number or a boolean word; then columns are cast accordingly.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        v = qcol(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~(v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(r"^[+-]?[0-9]+$")).alias(f"p{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~v.isin("True", "False", "TRUE", "FALSE", "true", "false")).alias(f"b{i}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    # A single summary row: one number per column and test.
    s = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(df.columns):
        v = qcol(c)
        nulls, rows = s[f"n{i}"], s["rows"]
        if nulls == rows:
            out.append(v.cast("double").alias(c))
        elif nulls == 0 and s[f"i{i}"] == 0:
            out.append(v.cast("bigint").alias(c))
        elif s[f"p{i}"] == 0 or s[f"d{i}"] == 0:
            out.append(v.cast("double").alias(c))
        elif nulls == 0 and s[f"b{i}"] == 0:
            out.append(F.lower(v).cast("boolean").alias(c))
        else:
            out.append(v.alias(c))
    return df.select(*out)
