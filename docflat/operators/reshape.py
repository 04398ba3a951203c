"""Struct and array reshaping of nested documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _resolve(df: DataFrame, path: str) -> tuple[Column, T.DataType]:
    parts = path.split(".")
    col = F.col(parts[0])
    dtype = df.schema[parts[0]].dataType
    for p in parts[1:]:
        col = col.getField(p)
        dtype = dtype[p].dataType
    return col, dtype


def flatten_struct(df: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift every direct field of the struct at ``path`` to a column (one level, no prefix).

    Field names are used verbatim, so names with dots or spaces survive.  A NULL
    struct gives NULL fields.  ``keep`` columns are carried in front.
    """
    col, dtype = _resolve(df, path)
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{path} is not a struct")
    return df.select(*keep, *[col.getField(f.name).alias(f.name) for f in dtype.fields])


def explode_structs(df: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per struct of the array at ``path``, its fields as columns.

    A NULL or empty array gives no rows; a NULL element gives a row of NULL fields.
    """
    col, dtype = _resolve(df, path)
    if not isinstance(dtype, T.ArrayType) or not isinstance(dtype.elementType, T.StructType):
        raise TypeError(f"{path} is not an array of structs")
    fields = dtype.elementType.fields
    exploded = df.select(*keep, F.explode(col).alias("_element"))
    return exploded.select(*keep, *[F.col("_element").getField(f.name).alias(f.name) for f in fields])


def explode_rows(df: DataFrame, path: str = "doc.data", keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """One row per inner array of an array of arrays; repeats are kept.

    With ``position`` the zero-based index of the row inside its document is added.
    """
    col, _ = _resolve(df, path)
    if position:
        return df.select(*keep, F.posexplode(col).alias(position, "row"))
    return df.select(*keep, F.explode(col).alias("row"))


def array_to_columns(df: DataFrame, column: str, width: int, prefix: str = "col") -> DataFrame:
    """Spread cells 0..width-1 of an array column into ``col1`` ... ``colN``; missing cells are NULL."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, *[F.get(F.col(column), i).alias(f"{prefix}{i + 1}") for i in range(width)])


def row_widths(docs: DataFrame) -> DataFrame:
    """Per document and row width: ``source_file, header_width, row_width, n_rows``.

    A document with no rows gives one line with ``row_width`` NULL and ``n_rows`` 0.
    """
    from docflat.sources.documents import view

    widths = docs.select(
        F.col("path").alias("source_file"),
        F.size(view("columns")).cast("int").alias("header_width"),
        F.explode_outer(F.transform(F.col("doc.data"), lambda r: F.size(r))).alias("row_width"),
    )
    return widths.groupBy("source_file", "header_width", F.col("row_width").cast("int").alias("row_width")).agg(
        F.count("row_width").alias("n_rows")
    )
