"""Document scan, the three loaded tables and header handling against the plain-Python model."""

import collections

import pytest

from brute import Docs, cell_text
from compare import assert_same, rows
from fixtures import data_dir
from docflat.plans import tables
from docflat.sources import parse_documents

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    return folder, Docs(folder)


def test_document_scan(spark, case):
    folder, docs = case
    expected = []
    for f, reason, doc in docs.scan:
        if reason is None:
            v = doc["meta"]["view"]
            expected.append((f["path"], True, v.get("id"), len(v["columns"]), len(doc["data"])))
        else:
            expected.append((f["path"], False, None, None, None))
    assert_same(rows(tables.json_document_scan(spark, folder)), expected)


def test_record_count(spark, case):
    folder, docs = case
    got = rows(tables.record_count(spark, folder))
    assert got == [(len(docs.records()), len(docs.valid))]


def test_records_table(spark, case):
    folder, docs = case
    df = tables.records_table(spark, folder)
    cols = [c for c in df.columns if c != "raw_data_id"]
    assert set(cols) - {"source_file"} == docs.columns()
    expected = [tuple(r.get(c) for c in cols) for r in docs.records()]
    assert_same(rows(df, cols), expected)
    assert df.select("raw_data_id").distinct().count() == 1


def test_metadata_table(spark, case):
    folder, docs = case
    df = tables.metadata_table(spark, folder)
    cols = ["source_file", "id", "name", "category", "createdAt", "rowsUpdatedAt", "publicationStage", "tags"]
    expected = []
    for f, doc in docs.valid:
        v = doc["meta"]["view"]
        expected.append((f["path"], *[v.get(c) for c in cols[1:]]))
    assert_same(rows(df, cols), expected)
    owners = {r["source_file"]: r["owner"] for r in df.collect()}
    for f, doc in docs.valid:
        o = doc["meta"]["view"].get("owner")
        assert (owners[f["path"]].asDict() if owners[f["path"]] else None) == o


def test_approvals_table(spark, case):
    folder, docs = case
    df = tables.approvals_table(spark, folder)
    expected = []
    for f, doc in docs.valid:
        for a in doc["meta"]["view"].get("approvals") or []:
            a = a or {}
            sub = a.get("submitter")
            expected.append(
                (f["path"], a.get("reviewedAt"), a.get("state"), a.get("submissionId"), sub.get("displayName") if sub else None, a.get("targetAudience"))
            )
    flat = df.select("source_file", "reviewedAt", "state", "submissionId", "submitter.displayName", "targetAudience")
    assert_same(rows(flat), expected)


def test_header_extract_and_dedup(spark, case):
    folder, docs = case
    from brute import dedupe

    ext, ded = [], []
    for f, doc in docs.valid:
        cols = doc["meta"]["view"]["columns"]
        names = [c["name"] for c in cols]
        for i, (c, renamed) in enumerate(zip(cols, dedupe(names))):
            ext.append((f["path"], i + 1, c["name"], c.get("dataTypeName")))
            ded.append((f["path"], i + 1, c["name"], renamed))
    assert_same(rows(tables.header_extract(spark, folder)), ext)
    assert_same(rows(tables.header_name_dedup(spark, folder)), ded)


def test_header_alignment(spark, case):
    folder, docs = case
    from brute import dedupe

    agg = collections.defaultdict(lambda: [0, 10**9, set()])
    for f, doc in docs.valid:
        cols = doc["meta"]["view"]["columns"]
        for i, (c, n) in enumerate(zip(cols, dedupe([c["name"] for c in cols]))):
            a = agg[n]
            a[0] += 1
            a[1] = min(a[1], i + 1)
            if c.get("dataTypeName") is not None:
                a[2].add(c["dataTypeName"])
    expected = [(n, a[0], a[1], sorted(a[2])) for n, a in agg.items()]
    assert_same(rows(tables.header_alignment(spark, folder)), expected)


def test_row_width_report(spark, case):
    folder, docs = case
    expected = []
    for f, doc in docs.valid:
        hw = len(doc["meta"]["view"]["columns"])
        widths = collections.Counter(len(r) for r in doc["data"])
        if not widths:
            expected.append((f["path"], hw, None, 0))
        for w, n in widths.items():
            expected.append((f["path"], hw, w, n))
    assert_same(rows(tables.row_width_report(spark, folder)), expected)


def test_lenient_int_cast(spark, case):
    folder, docs = case
    from brute import lenient_int

    counts = collections.Counter(r.get("Electric_Range") for r in docs.records())
    expected = [(t, lenient_int(t), n) for t, n in counts.items()]
    assert_same(rows(tables.lenient_int_cast(spark, folder)), expected)


def test_cell_text_rules():
    assert cell_text(None) is None
    assert cell_text(12) == "12"
    assert cell_text([1, "x"]) == '[1,"x"]'


def test_bare_numbers_keep_their_text(spark):
    # Made-up cells: bare numbers beside strings that hold quotation marks, commas and numbers.
    header = '{"meta":{"view":{"columns":[{"name":"x"}]}},"data":'
    bodies = {
        '[["a,1.50,","q\\"1.5,\\\\",1.50 , 1e2,\n-0,5,-1.5E+3,null]]}': ["a,1.50,", 'q"1.5,\\', "1.50", "1e2", "-0", "5", "-1.5E+3", None],
        "[[1.0,12345678901234567890,0.10]]}": ["1.0", "12345678901234567890", "0.10"],
        '[["1.0",7]]}': ["1.0", "7"],
    }
    files = spark.createDataFrame([(header + b,) for b in bodies], "body string")
    assert [r.doc.data[0] for r in parse_documents(files).collect()] == [*bodies.values()]


def test_anything_after_the_object_makes_a_file_broken(spark):
    good = '{"meta":{"view":{"columns":[{"name":"x"}]}},"data":[["1"]]}'
    files = spark.createDataFrame([(i, good + end) for i, end in enumerate(["", " \n", "{}", ",{}", "}", ",", " x", "]"])], "i int, body string")
    assert [r.reason for r in parse_documents(files).orderBy("i").collect()] == [None, None, *["not_json"] * 6]
