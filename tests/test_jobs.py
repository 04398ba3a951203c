"""Jobs that write: full refresh, failure safety, sinks, archive, publish and the landing stream."""

import datetime as dt
import uuid

import pytest

from compare import rows
from fixtures import document


def prefix():
    return f"t{uuid.uuid4().hex[:8]}_"


def test_real_folder_listing(spark, scratch_dir):
    import os

    from docflat.sources import list_files, read_landing_folder
    from docflat.sources.documents import parse_documents

    folder = f"{scratch_dir}/real-{uuid.uuid4().hex[:6]}/registry/x"
    os.makedirs(folder)
    body = document("x", [["1", "M", "X", "Battery (BEV)", "10"]])
    with open(f"{folder}/a.json", "w") as f:
        f.write(body)
    with open(f"{folder}/empty.json", "w") as f:
        f.write("")
    listed = {os.path.basename(r["path"]): r["length"] for r in list_files(spark, os.path.dirname(folder)).collect()}
    assert listed["a.json"] == len(body.encode())
    files = read_landing_folder(spark, os.path.dirname(folder))
    docs = {os.path.basename(r["path"]): r["valid"] for r in parse_documents(files).collect()}
    assert docs["a.json"] is True
    assert docs["empty.json"] is False and listed["empty.json"] == 0
