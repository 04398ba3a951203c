"""File listings: one row per observed file with its path, time, size and text.

A listing is what a binary-file scan of a landing or archive folder shows.  It
may hold the same path several times (a file delivered again later) and exact
copies of a row.  :func:`current_files` keeps the latest delivery of each path
without moving file bodies through a shuffle.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.operators.joins import DEFAULT_BROADCAST_ROWS

# Columns of a listing table.  ``modified_at`` is read as an instant, so the
# stored wall-clock values are taken as UTC whatever the session time zone.
LISTING_SCHEMA = "path STRING, modified_at TIMESTAMP, length BIGINT, body STRING"

# Hidden identity of a listing row: the Parquet file it sits in and its index there.
ROW_FILE, ROW_INDEX = "_row_file", "_row_index"


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet listing table, adding a stable identity for each stored row."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path).select(
        "path",
        "modified_at",
        "length",
        "body",
        F.col("_metadata.file_path").alias(ROW_FILE),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


def current_files(files: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Latest delivery of every path; identical repeated rows count once.

    The winning row of each path is chosen from the key columns alone (path,
    time and row identity are read, bodies are not).  The rows that lost, which
    are the repeated deliveries only, are then taken out by broadcast anti-joins
    over at most about ``max_broadcast_rows`` rows each, so bodies are never
    shuffled however many files there are.  A listing without row identity falls
    back to a per-path aggregation.
    """
    if ROW_FILE in files.columns and ROW_INDEX in files.columns:
        winners = (
            files.groupBy("path")
            .agg(F.max(F.struct("modified_at", ROW_FILE, ROW_INDEX)).alias("w"))
            .select(F.col("w").getField(ROW_FILE).alias(ROW_FILE), F.col("w").getField(ROW_INDEX).alias(ROW_INDEX))
        )
        lost = files.select(ROW_FILE, ROW_INDEX).join(winners, [ROW_FILE, ROW_INDEX], "left_anti")
        parts = -(-lost.count() // max_broadcast_rows)
        for part in range(parts):
            some = lost.where(F.pmod(F.xxhash64(ROW_FILE, ROW_INDEX), F.lit(parts)) == part)
            files = files.join(F.broadcast(some), [ROW_FILE, ROW_INDEX], "left_anti")
        return files
    cols = [c for c in files.columns if c != "path"]
    latest = files.groupBy("path").agg(F.max_by(F.struct(*cols), F.col("modified_at")).alias("w"))
    return latest.select("path", *[F.col("w").getField(c).alias(c) for c in cols])


def _folder(spark: SparkSession, path: str, recursive: bool) -> tuple[DataFrame, DataFrame]:
    """The files of a folder that have content, and the paths of the empty ones, which Spark's file sources pass over."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    # Spark lists the folder once, in parallel, and knows the names of all files from that.
    names = [(re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(name)),) for name in found.inputFiles()]
    return found, spark.createDataFrame(names, "path STRING").join(found.select("path"), "path", "left_anti")


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A folder, or a single file, as a listing: ``(path, modified_at, length)`` without reading file contents.

    Empty files are listed without their time, which Spark doesn't tell; hidden files
    (names that begin with ``.`` or ``_``) are left out.
    """
    found, empty = _folder(spark, path, recursive)
    return found.select("path", F.col("modificationTime").alias("modified_at"), "length").unionByName(
        empty.select("path", F.lit(None).cast("timestamp").alias("modified_at"), F.lit(0).cast("bigint").alias("length"))
    )


def read_landing_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A folder of export files, or a single one, as a listing with bodies: :func:`list_files` with each file's UTF-8 text."""
    found, empty = _folder(spark, path, recursive)
    return found.select("path", F.col("modificationTime").alias("modified_at"), "length", F.col("content").cast("string").alias("body")).unionByName(
        empty.select("path", F.lit(None).cast("timestamp").alias("modified_at"), F.lit(0).cast("bigint").alias("length"), F.lit("").alias("body"))
    )
