"""Where jobs keep state and intermediate tables when the caller names no location.

On a cluster every executor must see these folders, so they are derived from
the session: the checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``) and, when that is unset, the warehouse
directory that managed tables already live in.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else ``<warehouse>/_checkpoints``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared folder if it has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/docflat/{name}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Write a table to the warehouse once for all reads inside the block, and drop it afterwards.

    Unlike a cache it neither fills the executors' disks nor is lost with them, and each
    read takes only the columns it needs.
    """
    table = f"{name}__{uuid.uuid4().hex}"
    df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    try:
        yield df.sparkSession.table(table)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")


def read_if_present(spark: SparkSession, path: str, schema: str | None = None, merge: bool = False) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written there yet.  Any other failure to read is raised."""
    reader = spark.read.option("mergeSchema", str(merge).lower())
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
