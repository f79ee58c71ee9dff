import contextlib
import glob
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def write_parquet_tables(spark, folder, tables: dict):
    """Write small test DataFrames as <folder>/<name>.parquet tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@contextlib.contextmanager
def shuffled_joins(spark, **more):
    """No join is broadcast in this block, as with large tables; ``more`` are further settings of adaptive execution."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | {f"spark.sql.adaptive.{k}": v for k, v in more.items()}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _total(df, kind, metric):
    """Sum of a metric over all nodes of one kind in the plan that a collected DataFrame ran; what is reused counts once."""
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif name == kind:
            total += node.metrics().apply(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def shuffled_bytes(df):
    """Bytes that all shuffles of a collected DataFrame wrote."""
    return _total(df, "ShuffleExchangeExec", "shuffleBytesWritten")


def rows_read(df):
    """Rows that all scans of files gave a collected DataFrame."""
    return _total(df, "FileSourceScanExec", "numOutputRows")
