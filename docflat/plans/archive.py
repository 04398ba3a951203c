"""An archive of every delivery that stores equal contents once.

Two Parquet tables under one folder: ``bodies`` holds each distinct content under the
SHA-256 of its bytes, and ``deliveries`` refers every delivery (a path and its time) to
its content.  Nothing is ever rewritten: a run appends only what the archive lacks,
contents first, so a run that broke off is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.operators.joins import bounded_join
from docflat.plans.catalog import listing
from docflat.sources.listing import ROW_FILE, ROW_INDEX
from docflat.storage import fresh_dir, read_if_present, staged

BODIES = "content_id STRING, content STRING"
DELIVERIES = "path STRING, modified_at TIMESTAMP, length BIGINT, content_id STRING"


def archive_deliveries(files: DataFrame, archive: str) -> None:
    """Archive every delivery of a listing (:func:`~docflat.sources.listing.read_listing`); identical rows are one delivery.

    Contents move only if they are new: which ones those are is found from their digests.
    """
    spark = files.sparkSession
    row = [ROW_FILE, ROW_INDEX]
    with staged(files.select("path", "modified_at", "length", F.sha2("body", 256).alias("content_id"), *row), "deliveries") as digests:
        one = digests.groupBy("content_id").agg(F.min(F.struct(*row)).alias("row"))
        known = read_if_present(spark, f"{archive}/bodies", BODIES)
        if known is not None:
            one = one.join(known.select("content_id"), "content_id", "left_anti")
        fresh = one.select("content_id", "row.*")
        bodies = bounded_join(files.select("body", *row), fresh, row)
        bodies.select("content_id", F.col("body").alias("content")).write.mode("append").parquet(f"{archive}/bodies")
        deliveries = digests.select("path", "modified_at", "length", "content_id").dropDuplicates(["path", "modified_at"])
        known = read_if_present(spark, f"{archive}/deliveries", DELIVERIES)
        if known is not None:
            deliveries = deliveries.join(known.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
        deliveries.write.mode("append").parquet(f"{archive}/deliveries")


def restore(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived delivery with its content: ``path, modified_at, length, content, content_id``."""
    deliveries = spark.read.schema(DELIVERIES).parquet(f"{archive}/deliveries")
    bodies = spark.read.schema(BODIES).parquet(f"{archive}/bodies")
    return deliveries.join(bodies, "content_id").select("path", "modified_at", "length", "content", "content_id")


def deduplicated_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive every delivery of the landing folder and restore them all."""
    archive = archive or fresh_dir(spark, "deduplicated_archive")
    archive_deliveries(listing(spark, folder), archive)
    return restore(spark, archive)
