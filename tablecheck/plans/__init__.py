"""Specs turned into whole-table and per-group validation jobs.

    metrics    the shared counts every score, rate and verdict is read from
    scoring    rates, points, score, rating and the six verdicts as expressions
    quality    QualityReport: rates, deductions, scores and verdicts of a table or of each group
    stories    study-plan story rows: scores, findings, duplicates, quarantine, summaries, streams
    uploads    uploaded plan CSV files: parsing, typing, header checks, loading, validation
    notes      logged hours: parsing, deduplication, per-story and weekly totals
    shared     checks on other tables: repeated keys, value ranges, a CSV round trip
    story_sql  DuckDB SQL stating what several jobs return, for tests

Every job is a function ``(spark, folder)`` returning a lazy DataFrame; run
from the command line with ``python -m tablecheck``.
"""
