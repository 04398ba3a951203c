"""Physical-plan properties that matter at scale."""

import pytest

from fixtures import data_dir
from docflat.plans import  reports, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    reports.top_makes_by_range,
    reports.makes_by_count,
    tables.records_table,
    tables.json_document_scan,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_one_parse(spark, query):
    text = plan(query(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The document schema is parsed once; a second, schema-free parse only runs
    # for bodies whose first parse left nothing.
    assert text.count("from_json(ArrayType(StructType(StructField(meta") == 1


def test_records_shuffle_only_the_key_aggregate(spark):
    text = plan(tables.records_table(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(path" in text


def test_listing_scans_read_only_needed_columns(spark):
    text = plan(reports.top_makes_by_range(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    body_scan = [s for s in scans if "body" in s]
    key_scan = [s for s in scans if "body" not in s]
    assert len(body_scan) == 1 and "modified_at" not in body_scan[0]
    assert any("modified_at" in s for s in key_scan)
