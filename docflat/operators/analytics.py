"""Grouped rankings: top-k by mean or by count, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and one merge, not a full sort."""
    return df.orderBy(*order).limit(k)


def rank_by_mean(
    df: DataFrame,
    keys: Sequence[str],
    measure: Column,
    k: int = 25,
    count_name: str = "count",
    mean_name: str = "mean",
) -> DataFrame:
    """Groups with the highest mean of ``measure`` over rows with non-NULL keys and a measure above 0.

    Ties go to the keys in ascending order.  The count covers surviving rows only.
    """
    kept = df.select(*keys, measure.alias("_m")).where(F.col("_m") > 0)
    for key in keys:
        kept = kept.where(F.col(key).isNotNull())
    grouped = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.avg("_m").alias(mean_name))
    return top_k(grouped, [F.col(mean_name).desc(), *[F.col(c).asc_nulls_last() for c in keys]], k)


def rank_by_count(df: DataFrame, keys: Sequence[str], where: Column | None = None, k: int = 25) -> DataFrame:
    """Groups with the most rows, NULL keys forming their own groups; ties by keys ascending, NULLs last."""
    kept = df if where is None else df.where(where)
    grouped = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return top_k(grouped, [F.col("count").desc(), *[F.col(c).asc_nulls_last() for c in keys]], k)
