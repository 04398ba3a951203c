"""Vehicle history, sketches and learned fill-ins against the plain-Python model."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from brute import Docs, ev_class, lenient_int, vehicle_key
from compare import rows
from fixtures import data_dir
from docflat.plans import approx, models

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = data_dir(request.param)
    return folder, Docs(folder).records()


def keyed(recs):
    out = []
    for r in recs:
        k = vehicle_key(r.get("Vehicle_Id"))
        if k:
            out.append((k, r["_view"].get("rowsUpdatedAt"), r["source_file"], r["_pos"], r))
    return out


def latest_state(recs):
    best = {}
    for k, e, p, i, r in keyed(recs):
        if k not in best or (e, p, i) > best[k][:3]:
            best[k] = (e, p, i, r)
    return best


STATE = ["Make", "Model", "Model_Year", "Electric_Vehicle_Type", "Electric_Range"]


def test_approx_distinct_vehicles_by_make(spark, case):
    folder, recs = case
    exact = collections.defaultdict(set)
    for r in recs:
        exact[r.get("Make")]
        if r.get("Vehicle_Id") is not None:
            exact[r.get("Make")].add(r["Vehicle_Id"])
    got = dict(rows(approx.approx_distinct_vehicles_by_make(spark, folder)))
    assert set(got) == set(exact)
    for m, ids in exact.items():
        n = len(ids)
        assert got[m] == n if n <= 100 else abs(got[m] - n) <= 0.05 * n


def test_approx_range_quantiles_by_make(spark, case):
    folder, recs = case
    per = collections.defaultdict(list)
    for r in recs:
        v = lenient_int(r.get("Electric_Range"))
        if r.get("Make") is not None and v is not None and v > 0:
            per[r["Make"]].append(v)
    got = {r[0]: r[1:] for r in rows(approx.approx_range_quantiles_by_make(spark, folder))}
    assert set(got) == set(per)
    for m, vals in per.items():
        vals.sort()
        n, p50, p90 = got[m]
        assert n == len(vals)
        for q, est in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_approx_top_models(spark, case):
    folder, recs = case
    n = len(recs)
    counts = collections.Counter((r.get("Make"), r.get("Model")) for r in recs)
    got = {(r[0], r[1]): r[2] for r in rows(approx.approx_top_models(spark, folder))}
    for pair, c in counts.items():
        if c >= 0.011 * n:
            assert pair in got
        if c < 0.009 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.001 * n


def test_vehicle_type_classifier_quality(spark):
    folder = data_dir("sf0.01")
    from docflat.operators.records import records
    from docflat.plans.catalog import loaded_documents

    recs = records(loaded_documents(spark, folder), ["Vehicle_Id", "Make", "Model", "Electric_Range", "Electric_Vehicle_Type"])
    model = models.fit_type_model(recs)
    held = recs.where(F.expr("trim(Vehicle_Id)").endswith("7") & models.type_label("Electric_Vehicle_Type").isNotNull())
    pred = models.predict_type(model, held)
    acc = pred.agg(F.avg((F.col("predicted_type") == models.type_label("Electric_Vehicle_Type")).cast("double"))).first()[0]
    assert acc >= 0.97
    out = models.vehicle_type_classifier(spark, folder)
    assert out.count() == recs.where(models.type_label("Electric_Vehicle_Type").isNull()).count()
    assert {r[0] for r in out.select("predicted_type").distinct().collect()} <= {"PHEV", "BEV"}


def test_ev_class_rule():
    assert ev_class("Plug-in Hybrid Electric Vehicle (PHEV)") == "PHEV"
    assert ev_class("Battery (BEV) ") == "BEV"
    assert ev_class(None) == "unknown"
