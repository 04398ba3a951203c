"""Record-level registry reports against the plain-Python model."""

import collections
import re

import pytest

from brute import Docs, ev_class, lenient_int, lower_median, strip, two_format_date
from compare import assert_same, rows
from fixtures import data_dir
from docflat.plans import reports

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    return folder, Docs(folder).records()


def group(recs, key):
    g = collections.defaultdict(list)
    for r in recs:
        g[key(r)].append(r)
    return g


def vehicles(rs):
    return len({r.get("Vehicle_Id") for r in rs if r.get("Vehicle_Id") is not None})


def test_top_makes_by_range(spark, case):
    folder, recs = case
    kept = [(r.get("Make"), lenient_int(r.get("Electric_Range"))) for r in recs]
    kept = [(m, v) for m, v in kept if m is not None and v is not None and v > 0]
    g = group(kept, lambda x: x[0])
    stats = sorted(((m, len(v), sum(x[1] for x in v) / len(v)) for m, v in g.items()), key=lambda t: (-t[2], t[0]))[:25]
    got = rows(reports.top_makes_by_range(spark, folder))
    assert [g[0] for g in got] == [s[0] for s in stats]
    assert_same(got, stats)


def test_top_plugin_models(spark, case):
    folder, recs = case
    kept = [r for r in recs if "PHEV" in (r.get("Electric_Vehicle_Type") or "")]
    g = collections.Counter((r.get("Make"), r.get("Model")) for r in kept)
    order = sorted(g.items(), key=lambda kv: (-kv[1], kv[0][0] is None, kv[0][0] or "", kv[0][1] is None, kv[0][1] or ""))[:25]
    got = rows(reports.top_plugin_models(spark, folder))
    assert got == [(k[0], k[1], n) for k, n in order]


def test_makes_by_count(spark, case):
    folder, recs = case
    g = group(recs, lambda r: r.get("Make"))
    expected = [(m, len(rs), vehicles(rs), sum("PHEV" in (r.get("Electric_Vehicle_Type") or "") for r in rs)) for m, rs in g.items()]
    assert_same(rows(reports.makes_by_count(spark, folder)), expected)


def test_range_stats_by_make_model(spark, case):
    folder, recs = case
    kept = [(r.get("Make"), r.get("Model"), lenient_int(r.get("Electric_Range"))) for r in recs]
    kept = [k for k in kept if k[0] is not None and k[2] is not None and k[2] > 0]
    g = group(kept, lambda k: (k[0], k[1]))
    expected = [(m, md, len(v), min(x[2] for x in v), max(x[2] for x in v), sum(x[2] for x in v) / len(v)) for (m, md), v in g.items()]
    assert_same(rows(reports.range_stats_by_make_model(spark, folder)), expected)


def test_phev_share_by_region(spark, case):
    folder, recs = case
    g = group(recs, lambda r: r.get("Region"))
    expected = []
    for reg, rs in g.items():
        t = [r.get("Electric_Vehicle_Type") or "" for r in rs]
        p = sum("PHEV" in x for x in t)
        expected.append((reg, len(rs), p, sum("BEV" in x for x in t), p / len(rs)))
    assert_same(rows(reports.phev_share_by_region(spark, folder)), expected)


def _year(t):
    s = strip(t)
    return int(s) if s is not None and re.fullmatch(r"[0-9]{4}", s) else None


def test_vehicles_by_model_year(spark, case):
    folder, recs = case
    g = group(recs, lambda r: (_year(r.get("Model_Year")), ev_class(r.get("Electric_Vehicle_Type"))))
    expected = [(k[0], k[1], len(rs), vehicles(rs)) for k, rs in g.items()]
    assert_same(rows(reports.vehicles_by_model_year(spark, folder)), expected)


def test_registrations_by_month(spark, case):
    folder, recs = case

    def month(r):
        d = two_format_date(r.get("Registered_On"))
        return d.replace(day=1) if d else None

    g = group(recs, month)
    assert_same(rows(reports.registrations_by_month(spark, folder)), [(m, len(rs), vehicles(rs)) for m, rs in g.items()])


def test_eligibility_breakdown(spark, case):
    folder, recs = case
    g = group(recs, lambda r: r.get("Incentive_Eligibility"))
    assert_same(rows(reports.eligibility_breakdown(spark, folder)), [(k, len(rs), vehicles(rs)) for k, rs in g.items()])


def test_top_towns_by_count(spark, case):
    folder, recs = case
    g = group([r for r in recs if strip(r.get("Town"))], lambda r: strip(r.get("Town")))
    expected = sorted(((t, vehicles(rs)) for t, rs in g.items()), key=lambda x: (-x[1], x[0]))[:25]
    assert rows(reports.top_towns_by_count(spark, folder)) == expected


def test_make_name_variants(spark, case):
    folder, recs = case
    g = group([r for r in recs if r.get("Make") is not None], lambda r: strip(r["Make"]).upper())
    expected = []
    for k, rs in g.items():
        v = sorted({r["Make"] for r in rs})
        if len(v) > 1:
            expected.append((k, v, len(rs)))
    assert_same(rows(reports.make_name_variants(spark, folder)), expected)


def test_utility_split(spark, case):
    folder, recs = case
    per = collections.defaultdict(list)
    for r in recs:
        u = r.get("Utility")
        parts = {strip(p) for p in u.split("||")} if u is not None else set()
        for p in parts - {""}:
            per[p].append(r)
    assert_same(rows(reports.utility_split(spark, folder)), [(u, len(rs), vehicles(rs)) for u, rs in per.items()])


def test_model_year_range_trend(spark, case):
    folder, recs = case
    kept = []
    for r in recs:
        t = r.get("Electric_Vehicle_Type") or ""
        v, y = lenient_int(r.get("Electric_Range")), _year(r.get("Model_Year"))
        if "BEV" in t and "PHEV" not in t and v is not None and v > 0 and y is not None:
            kept.append((y, v))
    g = group(kept, lambda k: k[0])
    expected = [(y, len(v), sum(x[1] for x in v) / len(v), max(x[1] for x in v)) for y, v in g.items()]
    assert_same(rows(reports.model_year_range_trend(spark, folder)), expected)


def test_price_stats_by_make(spark, case):
    folder, recs = case
    kept = []
    for r in recs:
        p = strip(r.get("Base_Price"))
        if r.get("Make") is not None and p is not None and re.fullmatch(r"[0-9]+", p) and int(p) > 0:
            kept.append((r["Make"], int(p)))
    g = group(kept, lambda k: k[0])
    expected = [(m, len(v), min(x[1] for x in v), max(x[1] for x in v), sum(x[1] for x in v) / len(v)) for m, v in g.items()]
    assert_same(rows(reports.price_stats_by_make(spark, folder)), expected)


def test_district_type_counts(spark, case):
    folder, recs = case

    def district(t):
        s = strip(t)
        return int(s) if s is not None and re.fullmatch(r"[0-9]{1,3}", s) else None

    g = group(recs, lambda r: (district(r.get("District")), ev_class(r.get("Electric_Vehicle_Type"))))
    assert_same(rows(reports.district_type_counts(spark, folder)), [(k[0], k[1], vehicles(rs)) for k, rs in g.items()])


def test_range_outliers_by_model(spark, case):
    folder, recs = case
    kept = [(r, lenient_int(r.get("Electric_Range"))) for r in recs]
    kept = [(r, v) for r, v in kept if r.get("Make") is not None and r.get("Model") is not None and v is not None and v > 0]
    g = group(kept, lambda k: (k[0]["Make"], k[0]["Model"]))
    expected = []
    for (m, md), items in g.items():
        med = lower_median([v for _, v in items])
        for r, v in items:
            if v < med * 0.5 or v > med * 1.5:
                expected.append((r["source_file"], r.get("Vehicle_Id"), m, md, v, med))
    assert_same(rows(reports.range_outliers_by_model(spark, folder)), expected)


def test_typed_records(spark, case):
    folder, recs = case
    got = reports.typed_records(spark, folder)
    assert got.count() == len(recs)
    by_range = collections.Counter(lenient_int(r.get("Electric_Range")) for r in recs)
    assert collections.Counter(r["electric_range"] for r in got.select("electric_range").collect()) == by_range
    dates = collections.Counter(two_format_date(r.get("Registered_On")) for r in recs)
    assert collections.Counter(r["registered_on"] for r in got.select("registered_on").collect()) == dates
