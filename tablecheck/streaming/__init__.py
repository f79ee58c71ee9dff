"""Incremental jobs: Structured Streaming aggregates kept in Spark's state store.

Each micro-batch appends the new totals of the keys it touched to the job's
result table. Readers take the newest row of each key, so a batch that is
written again after a failure changes nothing: a restart neither loses nor
double-counts.
"""
