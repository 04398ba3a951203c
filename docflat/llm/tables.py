"""Reading input tables, storing intermediate ones and handing texts to Python in slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from docflat.storage import fresh_dir

#: Bytes of text that one Python step works on at a time; a longer text is a slice of its own.
SLICE_CHARS = 3_000_000
#: Whether Spark removes shuffle files at the end of a query instead of some time after.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, tidy: bool = False) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that later steps neither repeat its work nor need the executors that did it.

    With ``tidy`` the executors drop their shuffle files as soon as the table is written.
    """
    path, conf = fresh_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true" if tidy else before)
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spans(lengths: list[int], most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Where to cut a list of texts, given their lengths, so that each part stays below ``most``."""
    begin = size = 0
    for end, n in enumerate(lengths):
        if size and size + n > most:
            yield begin, end
            begin, size = end, 0
        size += n
    if begin < len(lengths):
        yield begin, len(lengths)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Record batches cut by the size of their texts, with those texts; null becomes empty."""
    for batch in batches:
        column = batch.column(text)
        for a, b in spans(pc.fill_null(pc.binary_length(column), 0).to_pylist(), most):
            yield batch.slice(a, b - a), [t or "" for t in column.slice(a, b - a).to_pylist()]
