"""Failures and awkward inputs: nothing is lost, repeated or half accepted."""

import os

import pytest
from docflat.functions.casts import lenient_int, point_coordinates
from docflat.plans import approx, tables
from docflat.plans.catalog import listing
from docflat.sources.listing import current_files
from fixtures import GOLDEN_ROWS, HEADER, document, write_listing
from pyspark.sql import functions as F


def test_names_that_differ_by_case_between_files_are_one_column(spark):
    other = [n.upper() for n in HEADER]
    folder = write_listing([("/l/a.json", 1, document("d-1", GOLDEN_ROWS)), ("/l/b.json", 1, document("d-2", [[9, "ELM", "E1", None, "5"]], header=other)), ("/l/c.json", 1, document("d-3", GOLDEN_ROWS))])
    records = tables.records_table(spark, folder)
    assert "Make" in records.columns
    assert "MAKE" not in records.columns
    assert [r.Make for r in records.where("source_file = '/l/b.json'").collect()] == ["ELM"]


GOOD = document("d-1", [[1, "ALDER", "A1", None, "5"]])


@pytest.mark.parametrize("body", [GOOD + GOOD, GOOD + " junk }", GOOD + ", " + GOOD, GOOD.replace('"', "'"), GOOD.replace("[1,", "[NaN,"), f"[{GOOD}]", GOOD[:-3]])
def test_only_one_json_object_is_a_document(spark, body):
    folder = write_listing([("/l/bad.json", 1, body), ("/l/good.json", 1, f" {GOOD}\n")])
    assert {r.path: r.valid for r in tables.json_document_scan(spark, folder).collect()} == {"/l/bad.json": False, "/l/good.json": True}


def test_every_header_name_gets_a_column_of_its_own(spark):
    folder = write_listing([("/l/a.json", 1, document("d-1", [["1", "2", "3", "4"]], header=["Make", "make", "make_2", "raw_data_id"]))])
    row = tables.records_table(spark, folder).first().asDict()
    assert {k: v for k, v in row.items() if v in ("1", "2", "3", "4")} == {"Make": "1", "make_3": "2", "make_2": "3", "raw_data_id_2": "4"}


def test_values_are_converted_as_written(spark):
    numbers = {"0.99999999999": 0, "-0.9": 0, ".5": 0, "-.5": 0, "12.": 12, "2147483647.9": 2147483647, "2147483648": None, "1e2": None}
    df = spark.createDataFrame([(k,) for k in numbers], "t string")
    assert {r.t: r.n for r in df.select("t", lenient_int("t").alias("n")).collect()} == numbers
    points = spark.createDataFrame([("POINT (1 2)",), ("POINT (1 2)\n",)], "p string")
    assert [r[0] for r in points.select(point_coordinates("p")[0]).collect()] == [1.0, None]


def test_empty_vehicle_ids_count(spark):
    rows = [["", "ALDER", "A1", None, "5"], ["x", "ALDER", "A1", None, "5"], [None, "ALDER", "A1", None, "5"]]
    folder = write_listing([("/l/a.json", 1, document("d-1", rows))])
    assert approx.approx_distinct_vehicles_by_make(spark, folder).first().approx_vehicles == 2


def test_bodies_are_never_shuffled(spark):
    folder = write_listing([(f"/l/{i % 7}.json", i, GOOD) for i in range(40)])
    files = listing(spark, folder)
    latest = current_files(files, max_broadcast_rows=5)
    text = latest._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in text.split("BroadcastExchange")[0]
    assert {(r.path, r.modified_at) for r in latest.collect()} == {(r.path, r.m) for r in files.groupBy("path").agg(F.max("modified_at").alias("m")).collect()}
