"""tablecheck: data-quality checks for large tables, built on Spark DataFrames.

Every check takes a DataFrame and returns a lazy DataFrame. Checks express
their work with Spark's own expressions, so Catalyst prunes columns, pushes
filters into the scan and shares partial aggregation across checks.

Subpackages:
    functions  column expressions: missing values, integer parsing, rounding, number text
    sources    readers and writers: CSV text, CSV files, row positions, audit tables
    operators  checks and table operators: schema, nulls, rules, duplicates, transforms
    plans      table specs, scoring and the validation jobs built from them
    streaming  incremental versions of the validation jobs
"""

from tablecheck.spec import ColumnSpec, Rule, TableSpec

__all__ = ["ColumnSpec", "Rule", "TableSpec"]
