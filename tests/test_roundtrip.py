"""Round trip: a table written as export documents comes back from the records table unchanged."""

import collections
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import clean, dedupe
from compare import assert_same, rows
from docflat.plans import tables
from fixtures import write_listing

cell = st.one_of(st.none(), st.text(max_size=12))
name = st.text(alphabet=st.sampled_from("abAB _.-()x1é"), min_size=1, max_size=6)


@st.composite
def exports(draw):
    header = draw(st.lists(name, min_size=1, max_size=5))
    docs = []
    for d in range(draw(st.integers(1, 3))):
        rows_ = draw(st.lists(st.lists(cell, min_size=len(header), max_size=len(header)), max_size=6))
        docs.append(rows_)
    return header, docs


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(exports())
def test_records_round_trip(spark, export):
    header, docs = export
    listing = []
    expected = []
    names = dedupe([clean(n) for n in header])
    for i, data in enumerate(docs):
        path = f"/l/doc-{i}.json"
        view = {"id": f"v{i}", "columns": [{"name": n} for n in header]}
        listing.append((path, 1, json.dumps({"meta": {"view": view}, "data": data})))
        expected += [(path, *row) for row in data]
    folder = write_listing(listing)
    got = tables.records_table(spark, folder)
    assert {c for c in got.columns if c not in ("source_file", "raw_data_id")} == set(names)
    assert_same(rows(got, ["source_file", *names]), expected)
    assert collections.Counter(names).most_common(1)[0][1] == 1
