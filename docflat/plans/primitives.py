"""The building-block operations of the loader, each shown as a query over the landed exports.

Each function applies one basic operation (a scan through SQL, a filter, a
projection, a reshape, an aggregate, a sort) to the current loadable documents
or their records, so every operation can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.casts import lenient_int
from docflat.operators.analytics import top_k
from docflat.operators.records import records_table
from docflat.operators.reshape import array_to_columns, explode_rows, explode_structs, flatten_struct
from docflat.plans.catalog import EV_TYPE, MAKE, MODEL, RANGE, current_documents, loaded_documents, loaded_records, new_load_id
from docflat.plans.tables import header_extract
from docflat.sources.documents import drop_corrupt, view


def _view_name(prefix: str) -> str:
    return f"{prefix}_{new_load_id().replace('-', '_')}"


def sql_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the records table, read back through SQL by name."""
    name = _view_name("records")
    records_table(loaded_documents(spark, folder), new_load_id()).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def temp_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records per make, answered in SQL over a session view of the records."""
    name = _view_name("records")
    loaded_records(spark, folder, [MAKE]).createOrReplaceTempView(name)
    return spark.sql(f"SELECT Make, COUNT(*) AS n_records FROM {name} GROUP BY Make")


def corrupt_document_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Current landed documents that parsed without error, with their dataset id."""
    syntax = F.col("reason").isNull() | ~F.col("reason").isin("empty", "not_json")
    parsed = current_documents(spark, folder).where(F.col("doc").isNotNull() & syntax).select("path", "doc.*")
    return drop_corrupt(parsed).select("path", F.col("meta.view.id").alias("view_id"))


def nested_path_select(spark: SparkSession, folder: str) -> DataFrame:
    """The owner's display name of every loaded document (NULL when the owner is absent)."""
    return loaded_documents(spark, folder).select("path", view("owner").getField("displayName").alias("owner_name"))


def select_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Records with columns picked, renamed and computed by SQL expressions."""
    recs = loaded_records(spark, folder, [MAKE, MODEL, RANGE])
    return recs.selectExpr("source_file", "Make AS make", "Model AS model", "upper(trim(Make)) AS make_key")


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """The records table without its load id column."""
    return records_table(loaded_documents(spark, folder), new_load_id()).drop("raw_data_id")


def positional_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The header listing with all its columns renamed by position."""
    return header_extract(spark, folder).toDF("file", "position", "column_name", "declared_type")


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Make and whole-number range of the records that have both."""
    recs = loaded_records(spark, folder, [MAKE, RANGE]).select(MAKE, lenient_int(RANGE).alias("Electric_Range"))
    return recs.dropna(how="any", subset=[MAKE, "Electric_Range"])


def comparison_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose range converts to a number above zero."""
    recs = loaded_records(spark, folder, [MAKE, RANGE]).select("source_file", MAKE, lenient_int(RANGE).alias("r"))
    return recs.where(F.col("r") > 0)


def substring_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Plug-in hybrid records: vehicle type containing 'PHEV' (case-sensitive)."""
    recs = loaded_records(spark, folder, [MAKE, MODEL, EV_TYPE])
    return recs.where(F.col(EV_TYPE).contains("PHEV")).select("source_file", MAKE, MODEL)


def struct_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The owner struct of every loaded document lifted to columns, one level deep."""
    docs = loaded_documents(spark, folder).withColumn("source_file", F.col("path"))
    return flatten_struct(docs, "doc.meta.view.owner", keep=["source_file"])


def struct_array_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per header entry of every loaded document, its fields as columns."""
    docs = loaded_documents(spark, folder).withColumn("source_file", F.col("path"))
    return explode_structs(docs, "doc.meta.view.columns", keep=["source_file"])


def row_array_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data row of every loaded document, still as an array of cells."""
    docs = loaded_documents(spark, folder).withColumn("source_file", F.col("path"))
    return explode_rows(docs, "doc.data", keep=["source_file"], position="pos")


def array_to_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row spread into columns col1..colN, N being the widest header."""
    docs = loaded_documents(spark, folder)
    width = docs.agg(F.max(F.size(view("columns")))).first()[0] or 0
    rows = explode_rows(docs.withColumn("source_file", F.col("path")), "doc.data", keep=["source_file"])
    return array_to_columns(rows, "row", width)


def global_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of loaded records (0 when there are none)."""
    return loaded_records(spark, folder, []).agg(F.count(F.lit(1)).alias("n_records"))


def grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per make and model; NULL forms its own group."""
    return loaded_records(spark, folder, [MAKE, MODEL]).groupBy(MAKE, MODEL).agg(F.count(F.lit(1)).alias("count"))


def grouped_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean whole-number range per make, over records with a range above zero."""
    recs = loaded_records(spark, folder, [MAKE, RANGE]).select(MAKE, lenient_int(RANGE).alias("r")).where(F.col("r") > 0)
    return recs.groupBy(MAKE).agg(F.count(F.lit(1)).alias("count"), F.avg("r").alias("avg_range"))


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Every make ordered by its number of records, highest first."""
    counts = loaded_records(spark, folder, [MAKE]).groupBy(MAKE).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.orderBy(F.col("n_records").desc(), F.col(MAKE).asc_nulls_last())


def top_k_models(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The ``k`` models with the most records, ties by make and model."""
    counts = loaded_records(spark, folder, [MAKE, MODEL]).groupBy(MAKE, MODEL).agg(F.count(F.lit(1)).alias("n_records"))
    return top_k(counts, [F.col("n_records").desc(), F.col(MAKE).asc_nulls_last(), F.col(MODEL).asc_nulls_last()], k)


def load_id_stamp(spark: SparkSession, folder: str, load_id: str | None = None) -> DataFrame:
    """Every loaded document's path stamped with one load id shared by the whole load."""
    return loaded_documents(spark, folder).select(F.col("path").alias("source_file"), F.lit(load_id or new_load_id()).alias("raw_data_id"))
