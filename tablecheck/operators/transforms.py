"""Column transforms and small table operators, each a built-in Spark expression.

filter_above, filter_max_length, square_round, flag_odd, round_by,
render_template, parse_integers and product_by. They compose with
``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.functions.columns import missing, qcol
from tablecheck.functions.numbers import MAX_ROUND_DIGITS, parse_integer, round_half_even


def filter_above(df: DataFrame, column: str, threshold: float = 75) -> DataFrame:
    """Rows whose value is present and strictly above ``threshold``."""
    return df.where(~missing(df, column) & (qcol(column) > F.lit(threshold)))


def filter_max_length(df: DataFrame, column: str, n: int = 7) -> DataFrame:
    """Rows whose text is present and at most ``n`` characters (Unicode code points) long."""
    return df.where(qcol(column).isNotNull() & (F.char_length(qcol(column)) <= n))


def square_round(df: DataFrame, column: str, digits: int = 3, name: str = "squared") -> DataFrame:
    """Add the value squared, rounded to ``digits`` decimals by its exact binary value, ties to even."""
    c = qcol(column)
    return df.withColumn(name, round_half_even(c * c, digits))


def flag_odd(df: DataFrame, column: str, name: str = "is_odd") -> DataFrame:
    """True for odd integers, negative ones included (-3 is odd, 0 is even)."""
    return df.withColumn(name, F.pmod(qcol(column), F.lit(2)) == 1)


def round_by(df: DataFrame, column: str, digits: Column, name: str = "rounded", max_digits: int = MAX_ROUND_DIGITS) -> DataFrame:
    """Round each value to its own number of decimals, capped at ``max_digits``."""
    d = F.least(digits.cast("int"), F.lit(max_digits))
    return df.withColumn(name, round_half_even(qcol(column), d))


def render_template(df: DataFrame, template: str, cols: Sequence[str], name: str = "message") -> DataFrame:
    """Fill a printf-style template (``%s``, ``%d``) from columns."""
    return df.withColumn(name, F.format_string(template, *[qcol(c) for c in cols]))


def parse_integers(df: DataFrame, column: str, parsed: str = "parsed", status: str = "status") -> DataFrame:
    """Add the parsed integer and a status (ok, invalid, overflow, missing) instead of failing."""
    value, st = parse_integer(qcol(column))
    return df.withColumn(parsed, value).withColumn(status, st)


def product_by(df: DataFrame, column: str, keys: Sequence[str] = (), name: str = "product", count_name: str = "n_values") -> DataFrame:
    """Exact product of the present values per group (1 for none), rounded once to a double.

    Beyond the double range it is +/-inf, below it 0 with the product's sign;
    any zero value makes it 0. Each input partition multiplies its own values
    of a group first, so a group's last step has one short text per partition,
    however many rows it has. The result does not depend on row order.
    """
    from tablecheck.functions.products import partial_product, whole_product

    value = F.when(~missing(df, column), qcol(column).cast("double")).alias("__value")
    v, keys = F.col("__value"), [qcol(k) for k in keys]
    inner = (v != 0) & (F.abs(v) != float("inf"))
    flags = {count_name: v.isNotNull(), "__negative": v < 0, "__zero": v == 0, "__endless": F.abs(v) == float("inf")}
    parts = df.select(*keys, value, F.spark_partition_id().alias("__part")).groupBy(*keys, "__part").agg(
        *[F.count_if(f).alias(n) for n, f in flags.items()], F.collect_list(F.when(inner, F.abs(v))).alias("__values")
    )
    parts = parts.withColumn("__values", partial_product("__values"))
    out = parts.groupBy(*keys).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in flags], F.collect_list("__values").alias("__values"))
    size = F.when(F.col("__endless") > 0, F.lit(float("inf"))).otherwise(whole_product("__values"))
    signed = F.when(F.col("__negative") % 2 == 1, -size).otherwise(size)
    return out.select(*keys, F.col(count_name), F.when(F.col("__zero") > 0, F.lit(0.0)).otherwise(signed).alias(name))
