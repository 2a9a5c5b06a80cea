"""CSV exports loaded without a schema, and fields that fail their types, against the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pandas as pd
import pytest

from tessera.plans import trending
from tessera.sources import csv_files

NA = set(csv_files.DEFAULT_NA_VALUES)
INTEGERS = ["category_id", "views", "likes", "dislikes", "comment_count"]
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z")


def records(base, table):
    """(file, record number, {column: text}) of every record."""
    lines = pd.read_parquet(os.path.join(base, f"{table}.parquet")).sort_values(["file_name", "line_no"])
    for name, part in lines.groupby("file_name"):
        header, *rows = csv.reader(io.StringIO("\n".join(part["line"])))
        for k, row in enumerate([r for r in rows if r], start=1):
            yield name, k, {c: v for c, v in reversed(list(zip(header, row))) if v not in NA}


def is_integer(text):
    return bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def is_time(text):
    try:
        return bool(TIME.fullmatch(text)) and dt.datetime.fromisoformat(text[:-1]) is not None
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = set()
    for source in ("trending_csv", "trending_csv_edited"):
        for name, k, fields in records(base, source):
            want |= {(source, name, k, c, fields[c]) for c in INTEGERS if c in fields and not is_integer(fields[c].strip(" "))}
            if "publish_time" in fields and not is_time(fields["publish_time"]):
                want.add((source, name, k, "publish_time", fields["publish_time"]))
    got = [tuple(r) for r in trending.export_quarantine(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_folder_load(spark, medium_dir):
    got = {r.name: r for r in trending.folder_load(spark, medium_dir).collect()}
    rows = [fields for _, _, fields in records(medium_dir, "trending_csv")]
    assert set(got) == {c for r in rows for c in r if c}
    for name, r in got.items():
        values = [f[name] for f in rows if name in f]
        assert (r.n_values, r.n_missing) == (len(values), len(rows) - len(values))
        if all(map(is_integer, values)):
            assert (r.type, r.min_number, r.max_number) == ("bigint", min(map(int, values)), max(map(int, values)))
    assert got["publish_time"].type == "timestamp" and got["publish_time"].min_time < got["publish_time"].max_time
    assert got["title"].type == "string"


def test_folder_with_odd_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,when,t\n1,2020-01-02T03:04:05.000Z,"x\n\ny"\n\n2,,z\n')
    (tmp_path / "b.csv").write_text("t,n,only\n")
    table = csv_files.read_csv_folder(spark, str(tmp_path), dates=["when"])
    assert dict(table.dtypes)["n"] == "bigint" and dict(table.dtypes)["when"] == "timestamp_ntz"
    rows = table.orderBy("record_no").collect()
    assert [(r.record_no, r.n, r.t) for r in rows] == [(1, 1, "x\n\ny"), (2, 2, "z")]
    parsed = csv_files.parse_csv_lines(csv_files.csv_lines(spark, str(tmp_path)), keep_empty_files=True)
    types = {(r.file_name, r.name): (r.type, r.n_missing) for r in csv_files.infer_types(parsed).collect()}
    assert types[("b.csv", "only")] == ("string", 0) and types[("a.csv", "when")] == ("string", 1) and len(types) == 6


def test_read_csv_infers_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text("i,f,s,d\n1,1.5,a,05/03/2020\n,2,,\n-3,1e3,7,06/03/2020\n")
    df = csv_files.read_csv(spark, str(tmp_path), dates={"d": "dd/MM/yyyy"})
    assert df.dtypes == [("i", "bigint"), ("f", "double"), ("s", "string"), ("d", "timestamp_ntz")]
    assert [tuple(r) for r in df.collect()] == [
        (1, 1.5, "a", dt.datetime(2020, 3, 5)), (None, 2.0, None, None), (-3, 1000.0, "7", dt.datetime(2020, 3, 6)),
    ]
