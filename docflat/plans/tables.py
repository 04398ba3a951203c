"""The loaded tables and the document-level views of one load of the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.casts import lenient_int
from docflat.operators.header import header_entries, name_mapping
from docflat.operators.records import records_table as build_records_table
from docflat.operators.reshape import explode_structs, flatten_struct, row_widths
from docflat.plans.catalog import RANGE, current_documents, loaded_documents, loaded_records, new_load_id
from docflat.plans.reference_sql import CURRENT_RECORDS
from docflat.sources.documents import document_scan, view

JSON_DOCUMENT_SCAN_SQL = CURRENT_RECORDS + """
SELECT path, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.meta.view.id') END AS view_id,
       CASE WHEN reason IS NULL THEN json_array_length(body, '$.meta.view.columns')::INTEGER END AS n_columns,
       CASE WHEN reason IS NULL THEN json_array_length(body, '$.data')::BIGINT END AS n_rows
FROM scan
"""

RECORD_COUNT_SQL = CURRENT_RECORDS + """
SELECT coalesce(sum(json_array_length(body, '$.data')), 0)::BIGINT AS n_records, count(*) AS n_files
FROM scan WHERE reason IS NULL
"""

HEADER_EXTRACT_SQL = CURRENT_RECORDS + """
SELECT path AS source_file, i::INTEGER AS ordinal,
       json_extract_string(body, '$.meta.view.columns[' || (i - 1) || '].name') AS name,
       json_extract_string(body, '$.meta.view.columns[' || (i - 1) || '].dataTypeName') AS data_type
FROM docs, range(1, CAST(json_array_length(body, '$.meta.view.columns') AS BIGINT) + 1) AS t(i)
"""

# Header entries of the loadable files with their names made distinct (verbatim rule).
_DEDUP = """, entries AS (
  SELECT path AS source_file, i::INTEGER AS ordinal,
         json_extract_string(body, '$.meta.view.columns[' || (i - 1) || '].name') AS source_name,
         json_extract_string(body, '$.meta.view.columns[' || (i - 1) || '].dataTypeName') AS data_type
  FROM docs, range(1, CAST(json_array_length(body, '$.meta.view.columns') AS BIGINT) + 1) AS t(i)
), dedup AS (
  SELECT *, CASE WHEN k > 1 THEN source_name || '_' || k ELSE source_name END AS column_name
  FROM (SELECT *, row_number() OVER (PARTITION BY source_file, lower(source_name) ORDER BY ordinal)
                  + CASE WHEN lower(source_name) IN ('source_file', 'raw_data_id') THEN 1 ELSE 0 END AS k
        FROM entries)
)
"""

HEADER_NAME_DEDUP_SQL = CURRENT_RECORDS + _DEDUP + """
SELECT source_file, ordinal, source_name, column_name FROM dedup
"""

HEADER_ALIGNMENT_SQL = CURRENT_RECORDS + _DEDUP + """
SELECT column_name, count(*) AS n_files, min(ordinal)::INTEGER AS min_ordinal,
       coalesce(list_sort(list_distinct(list(data_type) FILTER (WHERE data_type IS NOT NULL))), []::VARCHAR[])
         AS declared_types
FROM dedup GROUP BY column_name
"""

ROW_WIDTH_REPORT_SQL = CURRENT_RECORDS + """
SELECT path AS source_file, json_array_length(body, '$.meta.view.columns')::INTEGER AS header_width,
       json_array_length(r)::INTEGER AS row_width, count(*) AS n_rows
FROM (SELECT path, body, unnest(json_extract(body, '$.data[*]')) AS r FROM docs)
GROUP BY 1, 2, 3
UNION ALL
SELECT path, json_array_length(body, '$.meta.view.columns')::INTEGER, NULL, 0
FROM docs WHERE json_array_length(body, '$.data') = 0
"""

LENIENT_INT_CAST_SQL = CURRENT_RECORDS + """
SELECT range_text, any_value(r_int) AS range_int, count(*) AS n_records FROM typed GROUP BY range_text
"""


def metadata_table_of(docs: DataFrame, load_id: str) -> DataFrame:
    """One wide row per document: ``source_file``, every direct field of ``meta.view``, ``raw_data_id``."""
    flat = flatten_struct(docs.withColumn("source_file", F.col("path")), "doc.meta.view", keep=["source_file"])
    return flat.withColumn("raw_data_id", F.lit(load_id))


def approvals_table_of(docs: DataFrame, load_id: str) -> DataFrame:
    """One row per approval entry of each document, its direct fields as columns, and ``raw_data_id``."""
    rows = explode_structs(docs.withColumn("source_file", F.col("path")), "doc.meta.view.approvals", keep=["source_file"])
    return rows.withColumn("raw_data_id", F.lit(load_id))


def metadata_table(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """The metadata table of the current loadable landed files."""
    return metadata_table_of(loaded_documents(spark, folder), load_id or new_load_id())


def approvals_table(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """The approvals child table of the current loadable landed files."""
    return approvals_table_of(loaded_documents(spark, folder), load_id or new_load_id())


def records_table(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """Every data row of every current loadable landed file, named by its document's header."""
    return build_records_table(loaded_documents(spark, folder), load_id or new_load_id())


def json_document_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every current landed file: whether it is a loadable export, its dataset id and size."""
    return document_scan(current_documents(spark, folder))


def quarantine_of(docs: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the first reason that applies."""
    return docs.where(~F.col("valid")).select("path", "length", "modified_at", "reason")


def record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of loaded records and of the loadable files they come from (0 and 0 when none)."""
    docs = loaded_documents(spark, folder)
    return docs.agg(
        F.coalesce(F.sum(F.size("doc.data")), F.lit(0)).cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_files"),
    )


def header_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered header of every loaded document: position, name and declared type."""
    return header_entries(loaded_documents(spark, folder))


def header_name_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each header name of each loaded document and the distinct column name it is given."""
    return name_mapping(loaded_documents(spark, folder))


def row_width_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded document, how many rows have each cell count, beside the header width."""
    return row_widths(loaded_documents(spark, folder))


def lenient_int_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct Electric Range text, the whole number it converts to, and how often it occurs."""
    texts = loaded_records(spark, folder, [RANGE]).groupBy(F.col(RANGE).alias("range_text")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return texts.select("range_text", lenient_int("range_text").alias("range_int"), "n_records")


def header_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """The union of header columns over loaded documents: files carrying each, first position, declared types."""
    from docflat.operators.header import verbatim_column_names

    docs = loaded_documents(spark, folder)
    entries = docs.select(
        F.col("path"),
        F.posexplode(
            F.arrays_zip(
                verbatim_column_names().alias("column_name"),
                F.transform(view("columns"), lambda c: c.getField("dataTypeName")).alias("data_type"),
            )
        ).alias("pos", "e"),
    )
    # Names are distinct within one header, so a row count is a count of files.
    return entries.groupBy(F.col("e.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("n_files"),
        (F.min("pos") + 1).cast("int").alias("min_ordinal"),
        F.array_sort(F.collect_set("e.data_type")).alias("declared_types"),
    )


__all__ = [
    "metadata_table",
    "approvals_table",
    "records_table",
    "json_document_scan",
    "record_count",
    "header_extract",
    "header_name_dedup",
    "row_width_report",
    "lenient_int_cast",
    "header_alignment",
]
