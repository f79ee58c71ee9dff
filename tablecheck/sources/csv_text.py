"""Parse CSV documents held as text in a column, one document per row, with Spark's own functions.

One regular expression cuts a document into records and a second cuts a
record into fields. A field that starts with a double quote runs to the
closing quote (doubled quotes inside, commas and line breaks allowed) plus any
text up to the next comma; any other field runs to the next comma or line
break, quotes included as text. Records end at LF, with a CR before it
dropped; empty lines are skipped. All quantifiers are possessive, so matching
is linear and long quoted fields do not recurse. Enclosing quotes are then
removed and doubled quotes become one.

Output rows: ``kind`` is ``header`` (record_no -1) or ``record`` (record_no
from 0); a document where a quoted field never closes yields one ``error``
row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts read as missing values, matched exactly (no trimming, no case folding).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

RECORD_SCHEMA = "doc_id bigint, kind string, record_no bigint, n_fields int, n_header int, fields array<string>"

_QUOTED = '"(?:[^"]++|"")*+"'
_FIELD_IN_RECORD = "(?:" + _QUOTED + "[^,\\n]*+|[^,\\n]*+)"
# A record: fields separated by commas, then an optional CR and the LF (or the end).
RECORD_PATTERN = "(" + _FIELD_IN_RECORD + "(?:," + _FIELD_IN_RECORD + ")*+)\\r?(?:\\n|$)"
# A comma, then one field. Records get a leading comma, so no match is empty.
FIELD_PATTERN = ",(" + _QUOTED + "[^,]*+|[^,]*+)"
_UNQUOTE = "^" + '"((?:[^"]++|"")*+)"(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _UNQUOTE, 1)
    tail = F.regexp_extract(field, _UNQUOTE, 2)
    quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    return F.when(field.startswith('"') & field.rlike("(?s)" + _UNQUOTE), quoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """The fields of one record, enclosing quotes removed and doubled quotes made single."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1), _unquote)


def parse_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Split every document of ``docs`` into header and data records (see module doc)."""
    src = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull()
    )
    raw = F.regexp_extract_all(F.col("text"), F.lit(RECORD_PATTERN), 1)
    records = F.filter(
        F.transform(raw, lambda r: F.regexp_replace(r, "\\r$", "")), lambda r: r != ""
    )
    # A field that opens a quote and never closes it makes the document unreadable.
    unclosed = F.exists(
        F.col("__records"),
        lambda r: F.exists(
            F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), 1),
            lambda f: f.startswith('"') & ~f.rlike("(?s)" + _UNQUOTE),
        ),
    )
    split = src.select("doc_id", records.alias("__records"))
    split = split.withColumn("__readable", ~unclosed)
    docs_ok = split.where("__readable")
    rows = docs_ok.select(
        "doc_id",
        F.size(split_fields(F.col("__records")[0])).cast("int").alias("n_header"),
        F.posexplode("__records").alias("__i", "__record"),
    ).withColumn("fields", split_fields(F.col("__record")))
    ok = rows.select(
        "doc_id",
        F.when(F.col("__i") == 0, F.lit("header")).otherwise(F.lit("record")).alias("kind"),
        (F.col("__i") - 1).cast("bigint").alias("record_no"),
        F.size("fields").cast("int").alias("n_fields"),
        "n_header",
        "fields",
    )
    bad = split.where(~F.col("__readable")).select(
        "doc_id",
        F.lit("error").alias("kind"),
        F.lit(-2).cast("bigint").alias("record_no"),
        F.lit(0).alias("n_fields"),
        F.lit(0).alias("n_header"),
        F.array().cast("array<string>").alias("fields"),
    )
    return ok.unionByName(bad)


def null_tokens(fields: Column) -> Column:
    """Fields equal to a missing-value token become NULL."""
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    return F.transform(fields, lambda v: F.when(F.array_contains(tokens, v), F.lit(None)).otherwise(v))


def padded_values(fields: Column, n_fields: Column, n_header: Column) -> Column:
    """Fields with tokens nulled, padded with NULLs to the header width; extra fields kept."""
    vals = null_tokens(fields)
    pad = F.array_repeat(F.lit(None).cast("string"), F.greatest(n_header - n_fields, F.lit(0)))
    return F.concat(vals, pad)
