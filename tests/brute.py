"""A plain-Python model of the registry rules, used to check the Spark jobs on small tables.

It parses every body with the standard ``json`` module and applies the rules
row by row: no Spark, no shared code with the library.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

WS = " \t\n\x0b\x0c\r"
EPOCH = dt.datetime(1970, 1, 1)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def current(rows):
    """Latest delivery per path."""
    best = {}
    for r in rows:
        p = r["path"]
        if p not in best or r["modified_at"] > best[p]["modified_at"]:
            best[p] = r
    return list(best.values())


def classify(body):
    """(reason or None, parsed document or None)."""
    if body is None or body.strip(WS) == "":
        return "empty", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    data = doc.get("data")
    if not isinstance(data, list) or any(not isinstance(r, list) for r in data):
        return "no_rows", doc
    meta = doc.get("meta")
    view = meta.get("view") if isinstance(meta, dict) else None
    cols = view.get("columns") if isinstance(view, dict) else None
    if not isinstance(cols, list) or any(not isinstance(c, dict) or not isinstance(c.get("name"), str) for c in cols):
        return "no_header", doc
    return None, doc


def cell_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def dedupe(names, reserved=("source_file", "raw_data_id")):
    used = {r.lower() for r in reserved}
    every = {n.lower() for n in names}
    out = []
    for n in names:
        name, k = n, 2
        while name.lower() in used or (name != n and name.lower() in every):
            name, k = f"{n}_{k}", k + 1
        used.add(name.lower())
        out.append(name)
    return out


def clean(name):
    return re.sub(r"[^A-Za-z0-9_]+", "_", name)


class Docs:
    """The current files of a listing table, classified, with their records."""

    def __init__(self, folder, table="landed_files", latest_only=True):
        rows = read_table(folder, table)
        self.files = current(rows) if latest_only else rows
        self.all_rows = rows
        self.scan = []
        self.valid = []
        for f in self.files:
            reason, doc = classify(f["body"])
            self.scan.append((f, reason, doc))
            if reason is None:
                self.valid.append((f, doc))

    def view(self, doc):
        return doc["meta"]["view"]

    def header(self, doc):
        return [c["name"] for c in self.view(doc)["columns"]]

    def record_names(self, doc):
        return dedupe([clean(n) for n in self.header(doc)])

    def records(self):
        """One dict per data row: source_file, _pos, _view (meta.view) and the named cells."""
        out = []
        for f, doc in self.valid:
            names = self.record_names(doc)
            for i, row in enumerate(doc["data"]):
                rec = {"source_file": f["path"], "_pos": i, "_view": self.view(doc)}
                for j, n in enumerate(names):
                    rec[n] = cell_text(row[j]) if j < len(row) else None
                out.append(rec)
        return out

    def columns(self):
        names = set()
        for _, doc in self.valid:
            names.update(self.record_names(doc))
        return names


def lenient_int(t):
    if t is None:
        return None
    s = t.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return None
    neg = s.startswith("-")
    s = s.lstrip("+-")
    whole = s.split(".")[0] or "0"
    v = int(whole)
    v = -v if neg else v
    return v if -(2**31) <= v < 2**31 else None


def ts(epoch_seconds):
    return None if epoch_seconds is None else EPOCH + dt.timedelta(seconds=epoch_seconds)


def strip(t):
    return None if t is None else t.strip(WS)


def ev_class(t):
    low = (t or "").lower()
    return "PHEV" if "phev" in low else "BEV" if "bev" in low else "unknown"


def vehicle_key(t):
    s = strip(t)
    return s if s else None


def lower_median(values):
    v = sorted(values)
    return v[(len(v) - 1) // 2]


def two_format_date(t):
    if t is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")):
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
