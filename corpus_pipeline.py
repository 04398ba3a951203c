"""Prepare a corpus for training: drop toxic and poor documents and copies, then pack the rest.

Each stage takes ``(spark, docs, folder)`` and returns a table; all but the last return
documents. ``run`` applies them to the ``documents`` of a folder, storing each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm import near_copies, packing, quality, queries, toxicity
from docflat.llm.tables import read_table, stored


#: Documents that Spark hands to Python at a time. Its own default, 10,000, takes much memory outside the heap for whole texts.
BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session hand over fewer rows at a time; the setting is read when a stage's result is written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model doesn't reject; null and empty texts stay."""
    small_batches(spark)
    score = toxicity.scorer(spark, toxicity.train(docs, read_table(spark, folder, "labels").where(f"NOT {queries.HELD_OUT}")))
    return docs.where(score("text") < queries.TOXIC)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules; null and empty texts don't."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return quality.apply_policy(quality.judge(quality.measure(whole))).where("kept").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies and near copies, the one with the smallest id."""
    small_batches(spark)
    return near_copies.drop_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents cut into pieces, each placed in a sequence of 2048 tokens; columns as :func:`packing.pack` names them."""
    small_batches(spark)
    return packing.pack(docs, queries.vocabulary_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
