"""Registry reports over the records of the loaded export documents.

Each report reads only the record columns it needs, so the plan is: scan the
listing, keep the latest delivery of each path, parse, explode the rows, then
aggregate.  Aggregations run partial (map-side) first, so a make or region
holding a large share of the records never lands whole in one task; distinct
counts are split on the pair (group, vehicle id) first.

Given ``table``, the name of a stored records table, a report reads that table's columns
instead and parses no file; ``folder`` may then be None.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.casts import (
    digits_long,
    four_digit_year,
    lenient_int,
    point_coordinates,
    short_district,
    signed_int,
    signed_long,
    two_format_date,
)
from docflat.functions.text import ev_class, strip_ws
from docflat.operators.analytics import rank_by_count, rank_by_mean, top_k
from docflat.plans.catalog import EV_TYPE, MAKE, MODEL, MODEL_YEAR, RANGE, VEHICLE_ID, report_records
from docflat.plans.reference_sql import CURRENT_RECORDS

TOP_MAKES_BY_RANGE_SQL = CURRENT_RECORDS + """
SELECT make AS "Make", count(*) AS "count", avg(r_int) AS "Avg_Electric_Range"
FROM typed WHERE make IS NOT NULL AND r_int > 0
GROUP BY make ORDER BY 3 DESC, 1 LIMIT 25
"""

TOP_PLUGIN_MODELS_SQL = CURRENT_RECORDS + """
SELECT make AS "Make", model AS "Model", count(*) AS "count"
FROM typed WHERE contains(ev_type, 'PHEV')
GROUP BY make, model ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST LIMIT 25
"""

MAKES_BY_COUNT_SQL = CURRENT_RECORDS + """
SELECT make AS "Make", count(*) AS n_records, count(DISTINCT vehicle_id) AS n_vehicles,
       count(*) FILTER (WHERE contains(ev_type, 'PHEV')) AS n_phev
FROM typed GROUP BY make
"""

RANGE_STATS_BY_MAKE_MODEL_SQL = CURRENT_RECORDS + """
SELECT make AS "Make", model AS "Model", count(*) AS n, min(r_int) AS min_range, max(r_int) AS max_range,
       avg(r_int) AS avg_range
FROM typed WHERE make IS NOT NULL AND r_int > 0 GROUP BY make, model
"""

PHEV_SHARE_BY_REGION_SQL = CURRENT_RECORDS + """
SELECT region AS "Region", count(*) AS n_records,
       count(*) FILTER (WHERE contains(ev_type, 'PHEV')) AS n_phev,
       count(*) FILTER (WHERE contains(ev_type, 'BEV')) AS n_bev,
       (count(*) FILTER (WHERE contains(ev_type, 'PHEV')))::DOUBLE / count(*) AS phev_share
FROM typed GROUP BY region
"""

VEHICLES_BY_MODEL_YEAR_SQL = CURRENT_RECORDS + """
SELECT model_year, ev_class, count(*) AS n_records, count(DISTINCT vehicle_id) AS n_vehicles
FROM typed GROUP BY model_year, ev_class
"""

REGISTRATIONS_BY_MONTH_SQL = CURRENT_RECORDS + """
SELECT CAST(date_trunc('month', registered_on) AS DATE) AS month, count(*) AS n_records,
       count(DISTINCT vehicle_id) AS n_vehicles
FROM typed GROUP BY 1
"""

TOP_TOWNS_BY_COUNT_SQL = CURRENT_RECORDS + """
SELECT trim(town, WS) AS town, count(DISTINCT vehicle_id) AS n_vehicles
FROM typed WHERE trim(town, WS) <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 25
""".replace("WS", "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)")

UTILITY_SPLIT_SQL = CURRENT_RECORDS + """
SELECT utility_name AS utility, count(*) AS n_records, count(DISTINCT vehicle_id) AS n_vehicles
FROM (SELECT vehicle_id,
             unnest(list_distinct(list_filter(list_transform(string_split(utility, '||'), lambda p: trim(p, WS)),
                                              lambda p: p <> ''))) AS utility_name
      FROM typed WHERE utility IS NOT NULL)
GROUP BY 1
""".replace("WS", "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)")

MODEL_YEAR_RANGE_TREND_SQL = CURRENT_RECORDS + """
SELECT model_year, count(*) AS n, avg(r_int) AS avg_range, max(r_int) AS max_range
FROM typed
WHERE contains(ev_type, 'BEV') AND NOT contains(ev_type, 'PHEV') AND r_int > 0 AND model_year IS NOT NULL
GROUP BY model_year
"""

PRICE_STATS_BY_MAKE_SQL = CURRENT_RECORDS + """
SELECT make AS "Make", count(*) AS n_priced, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM typed WHERE make IS NOT NULL AND price > 0 GROUP BY make
"""

DISTRICT_TYPE_COUNTS_SQL = CURRENT_RECORDS + """
SELECT district, ev_class, count(DISTINCT vehicle_id) AS n_vehicles FROM typed GROUP BY district, ev_class
"""

RANGE_OUTLIERS_BY_MODEL_SQL = CURRENT_RECORDS + """, kept AS (
  SELECT source_file, vehicle_id, make, model, r_int FROM typed
  WHERE make IS NOT NULL AND model IS NOT NULL AND r_int > 0
), med AS (
  SELECT make, model, quantile_disc(r_int, 0.5) AS median FROM kept GROUP BY make, model
)
SELECT k.source_file, k.vehicle_id, k.make AS "Make", k.model AS "Model", k.r_int AS r, m.median
FROM kept k JOIN med m ON k.make = m.make AND k.model = m.model
WHERE k.r_int < m.median * 0.5 OR k.r_int > m.median * 1.5
"""

ELIGIBILITY_BREAKDOWN_SQL = CURRENT_RECORDS + """
SELECT eligibility AS "Incentive_Eligibility", count(*) AS n_records, count(DISTINCT vehicle_id) AS n_vehicles
FROM typed GROUP BY eligibility
"""

def _rows():
    return F.count(F.lit(1))


def _vehicles(alias: str = "n_vehicles"):
    return F.countDistinct(VEHICLE_ID).alias(alias)


def top_makes_by_range(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """The 25 makes with the highest mean electric range, with their record counts."""
    recs = report_records(spark, folder, [MAKE, RANGE], table)
    return rank_by_mean(recs, [MAKE], lenient_int(RANGE), k=25, count_name="count", mean_name="Avg_Electric_Range")


def top_plugin_models(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """The 25 make and model pairs with the most plug-in hybrid (PHEV) records."""
    recs = report_records(spark, folder, [MAKE, MODEL, EV_TYPE], table)
    return rank_by_count(recs.select(MAKE, MODEL, EV_TYPE), [MAKE, MODEL], where=F.col(EV_TYPE).contains("PHEV"), k=25)


def makes_by_count(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Per make as written: records, distinct vehicles and plug-in hybrid records."""
    recs = report_records(spark, folder, [VEHICLE_ID, MAKE, EV_TYPE], table)
    return recs.groupBy(MAKE).agg(
        _rows().alias("n_records"),
        _vehicles(),
        F.count(F.when(F.col(EV_TYPE).contains("PHEV"), 1)).alias("n_phev"),
    )


def range_stats_by_make_model(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Electric range count, minimum, maximum and mean per make and model with a known range."""
    recs = report_records(spark, folder, [MAKE, MODEL, RANGE], table).select(MAKE, MODEL, lenient_int(RANGE).alias("r"))
    kept = recs.where(F.col(MAKE).isNotNull() & (F.col("r") > 0))
    return kept.groupBy(MAKE, MODEL).agg(
        _rows().alias("n"),
        F.min("r").alias("min_range"),
        F.max("r").alias("max_range"),
        F.avg("r").alias("avg_range"),
    )


def phev_share_by_region(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Per region: records, plug-in hybrids, battery-electrics and the plug-in share."""
    recs = report_records(spark, folder, ["Region", EV_TYPE], table)
    grouped = recs.groupBy("Region").agg(
        _rows().alias("n_records"),
        F.count(F.when(F.col(EV_TYPE).contains("PHEV"), 1)).alias("n_phev"),
        F.count(F.when(F.col(EV_TYPE).contains("BEV"), 1)).alias("n_bev"),
    )
    return grouped.withColumn("phev_share", F.col("n_phev").cast("double") / F.col("n_records"))


def vehicles_by_model_year(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Records and distinct vehicles per model year and vehicle class (PHEV, BEV or unknown)."""
    recs = report_records(spark, folder, [VEHICLE_ID, MODEL_YEAR, EV_TYPE], table)
    keyed = recs.select(VEHICLE_ID, four_digit_year(MODEL_YEAR).alias("model_year"), ev_class(EV_TYPE).alias("ev_class"))
    return keyed.groupBy("model_year", "ev_class").agg(_rows().alias("n_records"), _vehicles())


def registrations_by_month(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Monthly registrations from Registered On, read as YYYY-MM-DD or MM/DD/YYYY."""
    recs = report_records(spark, folder, [VEHICLE_ID, "Registered_On"], table)
    keyed = recs.select(VEHICLE_ID, F.trunc(two_format_date("Registered_On"), "month").alias("month"))
    return keyed.groupBy("month").agg(_rows().alias("n_records"), _vehicles())


def eligibility_breakdown(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Records and distinct vehicles per incentive eligibility statement as written."""
    recs = report_records(spark, folder, [VEHICLE_ID, "Incentive_Eligibility"], table)
    return recs.groupBy("Incentive_Eligibility").agg(_rows().alias("n_records"), _vehicles())


def top_towns_by_count(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """The 25 towns (trimmed) with the most distinct registered vehicles."""
    recs = report_records(spark, folder, [VEHICLE_ID, "Town"], table).select(VEHICLE_ID, strip_ws("Town").alias("town"))
    grouped = recs.where(F.col("town") != "").groupBy("town").agg(_vehicles())
    return top_k(grouped, [F.col("n_vehicles").desc(), F.col("town").asc()], 25)


def make_name_variants(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Makes written in several ways that differ only by case or surrounding white space."""
    recs = report_records(spark, folder, [MAKE], table).where(F.col(MAKE).isNotNull())
    spellings = recs.groupBy(F.upper(strip_ws(MAKE)).alias("make_key"), MAKE).agg(_rows().alias("n"))
    keyed = spellings.groupBy("make_key").agg(
        F.array_sort(F.collect_list(MAKE)).alias("variants"),
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    return keyed.where(F.col("n_spellings") > 1).select("make_key", "variants", "n_records")


def utility_split(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Records and distinct vehicles per electric utility; one record may name several, joined by '||'."""
    recs = report_records(spark, folder, [VEHICLE_ID, "Utility"], table)
    parts = F.array_distinct(
        F.filter(F.transform(F.split(F.col("Utility"), r"\|\|"), lambda p: strip_ws(p)), lambda p: p != "")
    )
    exploded = recs.select(VEHICLE_ID, F.explode(parts).alias("utility"))
    return exploded.groupBy("utility").agg(_rows().alias("n_records"), _vehicles())


def model_year_range_trend(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Mean and largest electric range of battery-electric vehicles per model year."""
    recs = report_records(spark, folder, [MODEL_YEAR, EV_TYPE, RANGE], table)
    typed = recs.select(
        four_digit_year(MODEL_YEAR).alias("model_year"),
        lenient_int(RANGE).alias("r"),
        (F.col(EV_TYPE).contains("BEV") & ~F.col(EV_TYPE).contains("PHEV")).alias("bev"),
    )
    kept = typed.where(F.col("bev") & (F.col("r") > 0) & F.col("model_year").isNotNull())
    return kept.groupBy("model_year").agg(_rows().alias("n"), F.avg("r").alias("avg_range"), F.max("r").alias("max_range"))


def price_stats_by_make(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Base price count, minimum, maximum and mean per make over records with a published price."""
    recs = report_records(spark, folder, [MAKE, "Base_Price"], table).select(MAKE, digits_long("Base_Price").alias("price"))
    kept = recs.where(F.col(MAKE).isNotNull() & (F.col("price") > 0))
    return kept.groupBy(MAKE).agg(
        _rows().alias("n_priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def district_type_counts(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Distinct vehicles per district number and vehicle class."""
    recs = report_records(spark, folder, [VEHICLE_ID, "District", EV_TYPE], table)
    keyed = recs.select(VEHICLE_ID, short_district("District").alias("district"), ev_class(EV_TYPE).alias("ev_class"))
    return keyed.groupBy("district", "ev_class").agg(_vehicles())


def typed_records(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Every record with its text cells converted to typed values (NULL where a text has the wrong form)."""
    cols = [VEHICLE_ID, MODEL_YEAR, RANGE, "Base_Price", "District", "Vehicle_Location", "Registered_On", MAKE, MODEL, EV_TYPE]
    recs = report_records(spark, folder, cols, table)
    lon, lat = point_coordinates("Vehicle_Location")
    return recs.select(
        "source_file",
        digits_long(VEHICLE_ID).alias("vehicle_id"),
        four_digit_year(MODEL_YEAR).alias("model_year"),
        lenient_int(RANGE).alias("electric_range"),
        signed_long("Base_Price").alias("base_price"),
        signed_int("District").alias("district"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        two_format_date("Registered_On").alias("registered_on"),
        F.col(MAKE).alias("make"),
        F.col(MODEL).alias("model"),
        F.col(EV_TYPE).alias("ev_type"),
    )


def range_outliers_by_model(spark: SparkSession, folder: str | None, table: str | None = None) -> DataFrame:
    """Records whose range is below half or above one and a half times their make and model's median.

    The median is the lower middle value (``percentile_disc(0.5)``), computed as
    a mergeable per-group value-count aggregate, then joined back to the records.
    """
    recs = report_records(spark, folder, [VEHICLE_ID, MAKE, MODEL, RANGE], table).select(
        "source_file", F.col(VEHICLE_ID).alias("vehicle_id"), MAKE, MODEL, lenient_int(RANGE).alias("r")
    )
    kept = recs.where(F.col(MAKE).isNotNull() & F.col(MODEL).isNotNull() & (F.col("r") > 0))
    medians = kept.groupBy(MAKE, MODEL).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY r)").cast("int").alias("median")
    )
    joined = kept.join(medians, [MAKE, MODEL])
    far = (F.col("r") < F.col("median") * 0.5) | (F.col("r") > F.col("median") * 1.5)
    return joined.where(far).select("source_file", "vehicle_id", MAKE, MODEL, "r", "median")
