"""The records table: positional data rows named by their document's own header.

Cell *i* of a row belongs to header entry *i*.  Documents may order their
columns differently, add or lack some, so cells are aligned **by name**: for
every wanted column the document-level position of that name in its renamed
header is computed before the rows are exploded, and each row then reads its
cell with ``get``.  A name the document lacks, or a missing trailing cell,
gives NULL; cells beyond the header are never read.  The plan is a scan, an
explode and one projection: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflat.operators.header import record_column_names


def discover_columns(docs: DataFrame) -> list[str]:
    """Every records-table column name over ``docs``, ordered by mean header position, then name.

    Names of different documents that are equal but for case are one column, in the
    spelling most documents use (the first in order where they tie).

    Only distinct names reach the driver, so the cost is one pass over the
    headers and the result is as small as the variety of headers.
    """
    names = (
        docs.select(F.posexplode(record_column_names()).alias("pos", "name"))
        .groupBy("name")
        .agg(F.sum("pos").alias("pos"), F.count("pos").alias("n"))
        .collect()
    )
    spellings: dict[str, list] = {}
    for r in names:
        spellings.setdefault(r["name"].lower(), []).append(r)
    columns = [
        (sum(r["pos"] for r in same) / sum(r["n"] for r in same), min(same, key=lambda r: (-r["n"], r["name"]))["name"])
        for same in spellings.values()
    ]
    return [name for _, name in sorted(columns)]


def records(
    docs: DataFrame,
    columns: Sequence[str],
    doc_columns: Mapping[str, Column] | None = None,
    position: str | None = None,
    row: str | None = None,
) -> DataFrame:
    """One row per data element of every document, with the requested record columns.

    ``doc_columns`` adds document-level values (such as the dataset id) to every
    row, ``position`` the zero-based index of the row in its document, and
    ``row`` the whole row array cut or padded to the header width.
    """
    doc_columns = dict(doc_columns or {})
    extra = [v.alias(k) for k, v in doc_columns.items()]
    named = docs.select(
        F.col("path").alias("source_file"),
        *extra,
        F.transform(record_column_names(), lambda n: F.lower(n)).alias("_names"),
        F.size(F.col("doc.meta.view.columns")).alias("_width"),
        F.col("doc.data").alias("_data"),
    )
    # Positions are found once per document, before its rows are exploded.
    slots = [F.array_position("_names", F.lit(c.lower())).cast("int").alias(f"_slot{i}") for i, c in enumerate(columns)]
    keep = ["source_file", *doc_columns.keys()]
    per_doc = named.select(*keep, *slots, "_width", "_data")
    carried = [*keep, *[f"_slot{i}" for i in range(len(columns))], "_width"]
    exploded = per_doc.select(*carried, F.posexplode("_data").alias("_pos", "_row"))
    out = [
        "source_file",
        *doc_columns.keys(),
        *([F.col("_pos").alias(position)] if position else []),
        *[F.get(F.col("_row"), F.col(f"_slot{i}") - 1).alias(c) for i, c in enumerate(columns)],
    ]
    if row:
        padded = F.slice(
            F.concat(F.col("_row"), F.array_repeat(F.lit(None).cast("string"), F.col("_width"))), F.lit(1), F.col("_width")
        )
        out.append(padded.alias(row))
    return exploded.select(*out)


def records_table(docs: DataFrame, load_id: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The full records table: ``source_file``, one column per header name over all documents, ``raw_data_id``."""
    cols = list(columns) if columns is not None else discover_columns(docs)
    return records(docs, cols).withColumn("raw_data_id", F.lit(load_id))
