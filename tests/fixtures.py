"""Small made-up listing tables written to a scratch folder for edge-case tests.

All dataset ids, names, makes and values below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq


def data_dir(sf: str) -> str:
    """The folder of the shared test tables of one size."""
    return f"{os.environ['TEST_DATA_DIR']}/{sf}"


HEADER = ["Vehicle Id", "Make", "Model", "Electric Vehicle Type", "Electric Range"]


def document(view_id, rows, header=HEADER, approvals=None, exported=1_704_067_200, extra_view=None, **keep):
    view = {
        "id": view_id,
        "name": f"Registry {view_id}",
        "rowsUpdatedAt": exported,
        "owner": {"id": "o-1", "displayName": "Made-up Office"},
        "columns": [{"name": n, "dataTypeName": "number" if n in ("Vehicle Id", "Electric Range") else "text"} for n in header],
    }
    if approvals is not None:
        view["approvals"] = approvals
    view.update(extra_view or {})
    return json.dumps({"meta": {"view": view}, "data": rows}, **keep)


GOLDEN_ROWS = [
    [1, "ALDER", "A1", "Battery (BEV)", "200"],
    [2, "ALDER", "A2", "Hybrid (PHEV)", 40],
    [3, "ALDER", "A2", "Hybrid (PHEV)", "0"],
    [4, "BIRCH", "B1", "Hybrid (PHEV)", "30.7"],
    [5, "BIRCH", "B1", "Hybrid (PHEV)", None],
    [6, "CEDAR", "C1", "hybrid (phev)", "n/a"],
    [7, None, "X1", "Hybrid (PHEV)", "50"],
    [8, "DOGWOOD", "D1", None, "120"],
]

GOLDEN_APPROVALS = [
    {"reviewedAt": 1_700_000_000, "state": "approved", "submissionId": 1, "submitter": {"id": "u1", "displayName": "North"}},
    {"reviewedAt": 1_700_000_100, "state": "pending", "submissionId": 2, "submitter": None},
]


def write_listing(rows, folder=None, name="landed_files"):
    """Write ``(path, modified_at, body)`` rows as a listing table; returns the folder."""
    folder = folder or tempfile.mkdtemp(prefix="docflat-fixture-")
    base = dt.datetime(2024, 1, 1)
    table = pa.table(
        {
            "path": [r[0] for r in rows],
            "modified_at": pa.array([r[1] if isinstance(r[1], dt.datetime) else base + dt.timedelta(hours=r[1]) for r in rows], pa.timestamp("us")),
            "length": pa.array([len(r[2].encode()) for r in rows], pa.int64()),
            "body": [r[2] for r in rows],
        }
    )
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet")
    return folder
