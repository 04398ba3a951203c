"""Approximate registry statistics: mergeable sketches, cheap at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.casts import lenient_int
from docflat.plans.catalog import MAKE, MODEL, RANGE, VEHICLE_ID, loaded_records

# HyperLogLog sketch size (log2 of buckets); relative standard error about 0.8%,
# and exact counts while a sketch is small.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vehicles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vehicle ids per make, from one HyperLogLog sketch per make.

    Sketches pass over empty texts, so every id gets a first character.
    """
    recs = loaded_records(spark, folder, [VEHICLE_ID, MAKE])
    return recs.groupBy(MAKE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), VEHICLE_ID), HLL_LG_K)).alias("approx_vehicles")
    )


def approx_range_quantiles_by_make(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and estimated median and 90th percentile of electric range per make."""
    recs = loaded_records(spark, folder, [MAKE, RANGE]).select(MAKE, lenient_int(RANGE).alias("r"))
    kept = recs.where(F.col(MAKE).isNotNull() & (F.col("r") > 0))
    grouped = kept.groupBy(MAKE).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("r", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select(MAKE, "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_models(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Make and model pairs holding at least ``share`` of all records, with their counts.

    Pair counts are a partial-then-final aggregation, whose output is as small as
    the number of distinct pairs; the total is summed from those counts.
    """
    recs = loaded_records(spark, folder, [MAKE, MODEL])
    pairs = recs.groupBy(MAKE, MODEL).agg(F.count(F.lit(1)).alias("approx_count")).persist()
    total = pairs.agg(F.coalesce(F.sum("approx_count"), F.lit(0))).first()[0]
    return pairs.where(F.col("approx_count") >= F.lit(share * total))
