"""Which columns of a table were renamed, found by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that share less than this part of their values don't hold the same field.
LEAST = 0.1


def value_shares(table: DataFrame) -> DataFrame:
    """For every column and distinct text in it, which share of the column's filled cells holds it: ``name, value, share``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("value")) for c in table.columns])).alias("c")
    counts = table.select(cells).select("c.*").where("value IS NOT NULL").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("name").agg(F.sum("n").alias("total"))
    # One row per column.
    return counts.join(F.broadcast(totals), "name").select("name", "value", (F.col("n") / F.col("total")).alias("share"))


def column_likeness(older: DataFrame, newer: DataFrame) -> DataFrame:
    """How alike the columns of two tables are: ``old_name, new_name, likeness``, the part of their cells that agree in distribution.

    Cells are counted per column and text first, so the join grows with distinct texts, and
    a text meets at most one row per column however common it is.
    """
    old = value_shares(older).withColumnsRenamed({"name": "old_name", "share": "p"})
    new = value_shares(newer).withColumnsRenamed({"name": "new_name", "share": "q"})
    return old.join(new, "value").groupBy("old_name", "new_name").agg(F.sum(F.least("p", "q")).alias("likeness"))


def renamed_columns(older: DataFrame, newer: DataFrame, least: float = LEAST) -> DataFrame:
    """For every filled column of the older table, the column of the newer one that holds the same field: ``old_name, new_name``.

    Names, order of columns and order of rows play no part.  The most alike pair is matched
    first, then the most alike of those left; what shares less than ``least`` of its cells
    with any column left has no match.
    """
    # At most one row per pair of columns.
    alike = column_likeness(older, newer).where(F.col("likeness") >= least).collect()
    filled = [c for c, n in older.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in older.columns]).first().asDict().items() if n]
    matched: dict[str, str] = {}
    for pair in sorted(alike, key=lambda r: (-r["likeness"], r["old_name"], r["new_name"])):
        if pair["old_name"] not in matched and pair["new_name"] not in matched.values():
            matched[pair["old_name"]] = pair["new_name"]
    return older.sparkSession.createDataFrame([(c, matched.get(c)) for c in filled], "old_name STRING, new_name STRING")
