"""Names that are one typing error away from a far commoner one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def misspelled(names: DataFrame, times: int = 10) -> DataFrame:
    """Probably misspelled names: ``name, n_records, correction, n_correction``.

    ``names`` has one row per record with its ``name``.  Two names are near if inserting,
    deleting or replacing one character turns one into the other; a name is misspelled if a
    near one has at least ``times`` as many records, and the one with the most is its
    correction (of equals the first).

    Near names share what is left when one character is taken out, so no two names need be
    compared: of the names that differ only in one place only the commonest matters.  The
    work grows with the number of distinct names and their length.
    """
    counted = names.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    cut = counted.where("name <> ''").select("name", "n", place).withColumn("rest", F.expr("concat(left(name, place - 1), substring(name, place + 1))"))
    # The most records first, then the first name.
    rank = F.struct((-F.col("n")).alias("order"), F.col("name").alias("other"))
    replaced = cut.withColumn("best", F.min(rank).over(Window.partitionBy("place", "rest"))).select("name", "n", "best").where("best.other <> name")
    shorter = counted.select(F.col("name").alias("rest"), F.col("n").alias("n_rest"))
    pairs = cut.select("name", "n", "rest").distinct().join(shorter, "rest")
    longer = pairs.select("name", "n", F.struct((-F.col("n_rest")).alias("order"), F.col("rest").alias("other")).alias("best"))
    missing = pairs.select(F.col("rest").alias("name"), F.col("n_rest").alias("n"), rank.alias("best"))
    near = replaced.unionByName(longer).unionByName(missing).where(-F.col("best.order") >= times * F.col("n"))
    best = near.groupBy("name", "n").agg(F.min("best").alias("best"))
    return best.select("name", F.col("n").alias("n_records"), F.col("best.other").alias("correction"), (-F.col("best.order")).alias("n_correction"))
