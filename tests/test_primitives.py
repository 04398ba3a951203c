"""Building-block queries and the JSON file reader."""

import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brute import Docs, lenient_int
from compare import assert_same, rows
from docflat.operators.records import records_table
from docflat.plans import primitives
from docflat.sources import DOCUMENT_SCHEMA, as_documents, drop_corrupt, read_documents
from fixtures import GOLDEN_ROWS, data_dir, document


@pytest.fixture(scope="module")
def case():
    folder = data_dir("odd")
    return folder, Docs(folder).records()


def test_counts_and_groups(spark, case):
    folder, recs = case
    assert rows(primitives.global_count(spark, folder)) == [(len(recs),)]
    pairs = collections.Counter((r.get("Make"), r.get("Model")) for r in recs)
    assert_same(rows(primitives.grouped_count(spark, folder)), [(k[0], k[1], n) for k, n in pairs.items()])
    makes = collections.Counter(r.get("Make") for r in recs)
    got = rows(primitives.sort_descending(spark, folder))
    assert [n for _, n in got] == sorted(makes.values(), reverse=True)
    top = rows(primitives.top_k_models(spark, folder))
    assert len(top) == min(25, len(pairs)) and top[0][2] == max(pairs.values())


def test_filters(spark, case):
    folder, recs = case
    ranges = [lenient_int(r.get("Electric_Range")) for r in recs]
    assert primitives.comparison_filter(spark, folder).count() == sum(1 for v in ranges if v is not None and v > 0)
    both = sum(1 for r, v in zip(recs, ranges) if r.get("Make") is not None and v is not None)
    assert primitives.drop_null_rows(spark, folder).count() == both
    phev = sum(1 for r in recs if "PHEV" in (r.get("Electric_Vehicle_Type") or ""))
    assert primitives.substring_filter(spark, folder).count() == phev


def test_reshapes(spark, case):
    folder, recs = case
    docs = Docs(folder)
    width = max(len(doc["meta"]["view"]["columns"]) for _, doc in docs.valid)
    spread = primitives.array_to_columns_query(spark, folder)
    assert spread.count() == len(recs) and spread.columns[-1] == f"col{width}"
    assert primitives.struct_flatten(spark, folder).count() == len(docs.valid)
    entries = sum(len(doc["meta"]["view"]["columns"]) for _, doc in docs.valid)
    assert primitives.struct_array_explode(spark, folder).count() == entries
    assert primitives.row_array_explode(spark, folder).count() == len(recs)
    assert primitives.positional_rename(spark, folder).columns == ["file", "position", "column_name", "declared_type"]
    assert primitives.sql_table_scan(spark, folder).count() == len(recs)
    assert "raw_data_id" not in primitives.drop_column(spark, folder).columns
    assert primitives.load_id_stamp(spark, folder).select("raw_data_id").distinct().count() == 1


def test_read_documents_from_json_files(spark):
    folder = tempfile.mkdtemp(prefix="docflat-json-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(document("j-1", GOLDEN_ROWS, indent=2))
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write(document("j-2", GOLDEN_ROWS[:2])[:-15])
    raw = read_documents(spark, folder, schema=DOCUMENT_SCHEMA)
    clean = drop_corrupt(raw)
    assert len(clean.select("source_file", "meta").collect()) == 1
    recs = records_table(as_documents(clean), "load")
    assert recs.count() == len(GOLDEN_ROWS)
    assert rows(recs.where(F.col("Vehicle_Id") == "2"), ["Make", "Electric_Range"]) == [("ALDER", "40")]
