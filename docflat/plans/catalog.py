"""Access to the registry's input tables, kept as Parquet files in one folder.

``<folder>/landed_files.parquet`` and ``<folder>/archived_files.parquet`` are
listings of the landing and archive folders (path, modified_at, length, body);
``<folder>/catalog_files.parquet`` lists exports that follow approvals over time;
``<folder>/publish_targets.parquet`` maps loaded tables to warehouse targets.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.operators.records import records
from docflat.sources.documents import parse_documents, valid_documents, view
from docflat.sources.listing import current_files, read_listing

LANDED, ARCHIVED, CATALOG, TARGETS = "landed_files", "archived_files", "catalog_files", "publish_targets"

# Record columns the registry reports read, by their records-table names.
VEHICLE_ID, MAKE, MODEL = "Vehicle_Id", "Make", "Model"
MODEL_YEAR, EV_TYPE, RANGE = "Model_Year", "Electric_Vehicle_Type", "Electric_Range"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def listing(spark: SparkSession, folder: str, name: str = LANDED) -> DataFrame:
    return read_listing(spark, table_path(folder, name))


def publish_targets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, TARGETS))


def current_documents(spark: SparkSession, folder: str, name: str = LANDED) -> DataFrame:
    """The latest delivery of every landed path, parsed and classified."""
    return parse_documents(current_files(listing(spark, folder, name)))


def loaded_documents(spark: SparkSession, folder: str, name: str = LANDED) -> DataFrame:
    """The current landed files that are loadable export documents."""
    return valid_documents(current_documents(spark, folder, name))


def export_time() -> Column:
    """``meta.view.rowsUpdatedAt``: when the export was made, in epoch seconds."""
    return view("rowsUpdatedAt")


def loaded_records(
    spark: SparkSession,
    folder: str,
    columns,
    doc_columns=None,
    position: str | None = None,
    row: str | None = None,
) -> DataFrame:
    """Records of the loaded documents with only the named columns (and optional document values)."""
    return records(loaded_documents(spark, folder), columns, doc_columns=doc_columns, position=position, row=row)


def report_records(spark: SparkSession, folder: str | None, columns, table: str | None = None) -> DataFrame:
    """The named record columns from the stored records table ``table``, else from the folder's files.

    A column that no loaded file had is NULL, as it is when the files are read.
    """
    if table is None:
        return loaded_records(spark, folder, columns)
    stored = spark.table(table)
    present = {c.lower() for c in stored.columns}
    cells = [(F.col(c) if c.lower() in present else F.lit(None).cast("string")).alias(c) for c in columns]
    return stored.select("source_file", *cells)


def new_load_id() -> str:
    """A load id unique across loads, also two in the same second: epoch seconds and a random suffix."""
    return f"{int(time.time())}-{uuid.uuid4().hex[:12]}"


def vehicle_key(c: str = VEHICLE_ID) -> Column:
    """The vehicle id trimmed of white space; NULL when absent or empty."""
    from docflat.functions.text import strip_ws

    t = strip_ws(c)
    return F.when(t != F.lit(""), t)
