"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflat.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component_id``.

    ``links`` has the long columns ``a`` and ``b``. Each round gives an id the smallest
    label among its neighbours and then that label's own label, so that the rounds grow
    with the logarithm of the longest chain. Every round is written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "label"), "b").groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        roots = labels.select(F.col("id").alias("label"), F.col("label").alias("root"))
        new = stored(lower.join(roots, "label").select("id", F.least("label", "root").alias("label"), "old"), "labels")
        if new.where("label <> old").isEmpty():
            return new.select("id", F.col("label").alias("component_id"))
        labels = new.select("id", "label")
