"""Where jobs put the tables they write: the shared checkpoint folder of the session.

Scratch and output tables must live on storage every executor can reach, so
they go under the folder the cluster names in ``spark.checkpoint.dir``. A job
never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables under it")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """Folder of the tables that later sessions read and add to.

    The setting ``spark.tablecheck.tables``, else the folder that the session
    was given for checkpoints, which stays the same from session to session.
    """
    named = spark.conf.get("spark.tablecheck.tables", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        # Spark puts each session's checkpoints into a new folder below the given one.
        named = checkpoint_root(spark).rsplit("/", 1)[0]
    return f"{named.rstrip('/')}/tablecheck"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tablecheck/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reusable(df: DataFrame) -> DataFrame:
    """``df`` materialised to the checkpoint folder when one is set, else as is.

    For small intermediate results used by several later steps: with a shared
    folder they are computed once; without one they are recomputed, with the
    same result.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None):
        return checkpointed(df)
    return df


def write_and_read(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist yet, by default) and read it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later plans start from a plain file scan. Unlike a checkpoint, it carries no
    constraints of the plan that made it, which loops of joins would pile up.
    """
    path = new_output_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
