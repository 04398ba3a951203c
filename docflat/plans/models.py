"""Learned fill-ins for the registry: electric range and vehicle class.

Both are back-off lookup models (:mod:`docflat.operators.backoff`) trained
with one aggregation over the records.  Feature columns carry an ``f_`` prefix
because column names resolve case-insensitively.  Text features are compared after
trimming and upper-casing, so spelling variants of a make share statistics.
Vehicles whose trimmed id ends in the digit 7 form a held-out set that is
never used for training, so quality can be measured on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.functions.casts import lenient_int
from docflat.functions.text import ev_class, strip_ws
from docflat.operators.backoff import fit_levels, predict_levels
from docflat.operators.records import records
from docflat.plans.catalog import EV_TYPE, MAKE, MODEL, MODEL_YEAR, RANGE, VEHICLE_ID, loaded_documents, vehicle_key
from docflat.plans.history import latest_vehicle_state

HELD_OUT_DIGIT = "7"

RANGE_LEVELS = [
    ["f_make", "f_model", "f_class", "f_year"],
    ["f_make", "f_model", "f_class"],
    ["f_make", "f_model"],
    ["f_make", "f_class"],
    ["f_make"],
    ["f_class"],
    [],
]

TYPE_LEVELS = [["f_make", "f_model"], ["f_band"], ["f_make"], []]


def _norm(c) -> Column:
    t = F.upper(strip_ws(c))
    return F.when(t != "", t)


def held_out(vehicle_id: Column) -> Column:
    """True for vehicles kept out of training: trimmed id ending in the held-out digit."""
    return F.coalesce(vehicle_id.endswith(HELD_OUT_DIGIT), F.lit(False))


def range_features(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        _norm(MAKE).alias("f_make"),
        _norm(MODEL).alias("f_model"),
        ev_class(EV_TYPE).alias("f_class"),
        strip_ws(MODEL_YEAR).alias("f_year"),
    )


def fit_range_model(records_df: DataFrame) -> DataFrame:
    """Median known range per feature group, from records outside the held-out set."""
    train = range_features(records_df.where(~held_out(vehicle_key())).select(MAKE, MODEL, EV_TYPE, MODEL_YEAR, RANGE))
    train = train.select("*", lenient_int(RANGE).alias("r")).where(F.col("r") > 0)
    return fit_levels(train, RANGE_LEVELS, {"predicted_range": F.percentile_approx("r", 0.5, 1000).cast("double")})


def predict_range(model: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``vehicles`` (with Make, Model, Model_Year, Electric_Vehicle_Type) plus ``predicted_range``."""
    feats = range_features(vehicles)
    out = predict_levels(feats, model, RANGE_LEVELS, "predicted_range")
    return out.drop("f_make", "f_model", "f_class", "f_year")


def range_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted electric range for every vehicle whose latest published range is 0 or unknown."""
    docs = loaded_documents(spark, folder)
    model = fit_range_model(records(docs, [VEHICLE_ID, MAKE, MODEL, MODEL_YEAR, EV_TYPE, RANGE]))
    state = latest_vehicle_state(spark, folder)
    r = lenient_int(RANGE)
    unknown = state.where(r.isNull() | (r == 0))
    return predict_range(model, unknown).select("vehicle_id", F.greatest("predicted_range", F.lit(0.0)).alias("predicted_range"))


def type_label(c) -> Column:
    """'PHEV' or 'BEV' from the vehicle type text, NULL when it names neither."""
    cls = ev_class(c)
    return F.when(cls != "unknown", cls)


def type_features(df: DataFrame) -> DataFrame:
    r = lenient_int(RANGE)
    return df.select(
        "*",
        _norm(MAKE).alias("f_make"),
        _norm(MODEL).alias("f_model"),
        F.when(r > 0, F.least(F.floor(r / 20), F.lit(30))).cast("int").alias("f_band"),
    )


def fit_type_model(records_df: DataFrame) -> DataFrame:
    """Majority vehicle class per feature group, from labelled records outside the held-out set."""
    train = type_features(records_df.where(~held_out(vehicle_key())).select(MAKE, MODEL, RANGE, EV_TYPE))
    train = train.select("*", type_label(EV_TYPE).alias("label")).where(F.col("label").isNotNull())
    share = F.avg(F.when(F.col("label") == "PHEV", 1.0).otherwise(0.0))
    return fit_levels(train, TYPE_LEVELS, {"phev_share": share}, min_rows=2)


def predict_type(model: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (with Make, Model, Electric_Range) plus ``predicted_type``."""
    out = predict_levels(type_features(rows), model, TYPE_LEVELS, "phev_share")
    typed = out.withColumn("predicted_type", F.when(F.col("phev_share") >= 0.5, "PHEV").otherwise("BEV"))
    return typed.drop("f_make", "f_model", "f_band", "phev_share")


def vehicle_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class (PHEV or BEV) for every record whose vehicle type names neither."""
    recs = records(loaded_documents(spark, folder), [VEHICLE_ID, MAKE, MODEL, RANGE, EV_TYPE])
    model = fit_type_model(recs)
    unlabeled = recs.where(type_label(EV_TYPE).isNull())
    return predict_type(model, unlabeled).select("source_file", F.col(VEHICLE_ID).alias("vehicle_id"), "predicted_type")
