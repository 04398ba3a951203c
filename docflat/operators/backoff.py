"""Back-off lookup models learned with one grouping-sets aggregation.

A model is a table of per-group statistics at several levels of detail, from
the most specific feature combination down to the global value.  A prediction
takes the most specific level whose group has enough training rows.  Training
is a single aggregation pass (``GROUPING SETS``); prediction is one left join
per level against a table as small as the feature vocabulary, broadcast when
its checked size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.operators.joins import DEFAULT_BROADCAST_ROWS


def _features(levels: Sequence[Sequence[str]]) -> list[str]:
    seen: list[str] = []
    for level in levels:
        for f in level:
            if f not in seen:
                seen.append(f)
    return seen


def fit_levels(
    train: DataFrame,
    levels: Sequence[Sequence[str]],
    stats: dict[str, Column],
    min_rows: int = 3,
) -> DataFrame:
    """Per-group ``stats`` for every level (a list of feature columns); ``_level`` numbers the levels."""
    features = _features(levels)
    width = len(features)

    def gid(level) -> int:
        return sum(1 << (width - 1 - i) for i, f in enumerate(features) if f not in level)

    agg = train.groupingSets([[F.col(f) for f in level] for level in levels], *features).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_n"), *[c.alias(k) for k, c in stats.items()]
    )
    level_of = F.lit(None).cast("int")
    for i, level in reversed(list(enumerate(levels))):
        level_of = F.when(F.col("_gid") == gid(level), F.lit(i)).otherwise(level_of)
    return agg.where(F.col("_n") >= min_rows).select(level_of.alias("_level"), *features, *stats.keys())


def predict_levels(
    rows: DataFrame,
    model: DataFrame,
    levels: Sequence[Sequence[str]],
    value: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``value`` to ``rows``: the model's value at the most specific level whose group matches.

    NULL features never match, so such rows fall through to coarser levels.
    """
    model = model.persist()
    small = model.count() <= max_broadcast_rows
    dtype = model.schema[value].dataType
    out = rows
    for i, level in enumerate(levels):
        table = model.where(F.col("_level") == i).select(*level, F.col(value).alias(f"_v{i}"))
        if level:
            out = out.join(F.broadcast(table) if small else table, list(level), "left")
        else:
            first = table.first()
            out = out.withColumn(f"_v{i}", F.lit(first[0] if first is not None else None).cast(dtype))
    picks = [F.col(f"_v{i}") for i in range(len(levels))]
    return out.withColumn(value, F.coalesce(*picks)).drop(*[f"_v{i}" for i in range(len(levels))])
