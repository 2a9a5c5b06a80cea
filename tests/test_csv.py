"""CSV parsing against the csv module, on the export lines and on hand-made dirty files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import pandas as pd
import pytest

from tessera.plans import trending
from tessera.sources import csv_files

NA = set(csv_files.DEFAULT_NA_VALUES)
INT_COLS = {"category_id", "views", "likes", "dislikes", "comment_count"}


def _expected_records(files: dict[str, str]) -> dict[tuple[str, int], dict]:
    """Parse whole files with the csv module and type the declared columns."""
    out = {}
    for name, text in files.items():
        rows = list(csv.reader(io.StringIO(text)))
        header, data = rows[0], [r for r in rows[1:] if r]
        for i, fields in enumerate(data, start=1):
            rec = {}
            for col in ["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time",
                        "tags", "views", "likes", "dislikes", "comment_count", "description"]:
                v = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                if v in NA:
                    v = None
                if v is not None and col in INT_COLS:
                    v = int(v)
                if v is not None and col == "publish_time":
                    v = dt.datetime.fromisoformat(v.rstrip("Z"))
                rec[col] = v
            out[(name, i)] = rec
    return out


def _files_from_lines(pdf: pd.DataFrame) -> dict[str, str]:
    files = {}
    for name, part in pdf.sort_values(["file_name", "line_no"]).groupby("file_name"):
        files[name] = "\n".join(part["line"])
    return files


def _compare(got_df, expected):
    got = {(r["file_name"], r["record_no"]): r.asDict() for r in got_df.collect()}
    assert set(got) == set(expected)
    for key, rec in expected.items():
        for col, v in rec.items():
            assert got[key][col] == v, (key, col, got[key][col], v)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_export_lines_match_csv_module(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = pd.read_parquet(os.path.join(base, "trending_csv.parquet"))
    expected = _expected_records(_files_from_lines(lines))
    _compare(trending.ingest_exports(trending.export_lines(spark, base)), expected)


# Made-up export files for the test: a blank-named index column, reordered
# columns, doubled quotes, a quoted newline, missing-value tokens and blanks.
DIRTY = {
    "a.csv": (
        ",video_id,trending_date,title,channel_title,category_id,publish_time,tags,views,likes,dislikes,"
        "comment_count,description\n"
        '0,v1,20.01.02,"Say ""hi"", now",ch,10,2020-01-01T10:00:00.000Z,[none],100,5,1,2,"line one\nline two"\n'
        "1,v2,20.01.02,  padded  ,ch,NA,2020-01-01T11:00:00.000Z,[none],N/A,,0,0,None\n"
    ),
    "b.csv": (
        "title,video_id,trending_date,channel_title,category_id,publish_time,tags,likes,views,comment_count,"
        "dislikes,description\n"
        't3,v3,20.02.02,ch,22,2020-02-01T00:00:00.000Z,"""a""|""b""",7,70,1,0,#N/A\n'
    ),
}


def test_dirty_folder_through_the_line_reader(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    for name, text in DIRTY.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    lines = csv_files.csv_lines(spark, folder)
    expected = _expected_records({k: v.rstrip("\n") for k, v in DIRTY.items()})
    _compare(trending.ingest_exports(lines), expected)
    types = {(r.file_name, r.name): r.type for r in csv_files.infer_types(csv_files.parse_csv_lines(lines)).collect()}
    assert types[("a.csv", "")] == "bigint"
    assert types[("a.csv", "views")] == "bigint" and types[("a.csv", "title")] == "string"
    assert types[("b.csv", "description")] == "string"


def test_read_csv_keeps_empty_strings_apart_from_missing(spark):
    folder = tempfile.mkdtemp(prefix="csv-roundtrip-")
    rows = [(1, None, "a"), (2, "", " lead"), (3, 'q"uote, comma', "new\nline"), (4, "NA", "ünï")]
    df = spark.createDataFrame(rows, "id bigint, s string, t string")
    csv_files.write_csv(df, os.path.join(folder, "out"))
    back = csv_files.read_csv(spark, os.path.join(folder, "out"), schema="id bigint, s string, t string", multiline=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_quotes_inside_plain_fields_do_not_join_records(spark):
    # Made-up lines: inch marks in plain fields, quoted line breaks and doubled quotes, in many order buckets.
    kinds = ['7" disc,plain', '"said ""yes"", twice",b', '"line one\n\nline, two",c', ',""', '12",3"', '"a\n""\nb","c"']
    text = "x,y\n" + "\n".join(kinds[i * i % 7 % 6] for i in range(700))
    rows = [("f.csv", n, line) for n, line in enumerate(text.split("\n"), start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.record_no: r.fields for r in csv_files.parse_csv_lines(lines).collect()}
    expected = list(csv.reader(io.StringIO(text)))[1:]
    assert [got[n] for n in range(1, len(got) + 1)] == expected


def test_records_are_split_once_whatever_their_width(spark):
    # Made-up lines: a short record, a long one, quoted empty fields and spaces.
    rows = ["a,b,c,d", "1", "1,2,3,4,5", '"",,"",x', " 1 ,,\t,", '"x,y",NA,"q""q",null']
    lines = spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(rows, start=1)], "file_name string, line_no long, line string")
    parsed = csv_files.parse_csv_lines(lines)
    assert {r.record_no: r.fields for r in parsed.collect()} == {
        1: ["1", "", "", ""], 2: ["1", "2", "3", "4"], 3: ["", "", "", "x"], 4: [" 1 ", "", "\t", ""], 5: ["x,y", "NA", 'q"q', "null"]
    }
    plan = csv_files.typed_columns(parsed, "a string, b long, d string")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 2  # the header and the other records


def test_each_column_is_looked_up_once(spark):
    # Made-up records: a header with a missing and an unnamed column, missing-value tokens and numbers that are none.
    rows = ["n,,t", "1,x,NA", "many,y,", '"",z,null text', " 7 ", "NaN,,2020-03-05T19:18:50.000Z"]
    lines = spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(rows, start=1)], "file_name string, line_no long, line string")
    found = csv_files.typed_columns(csv_files.parse_csv_lines(lines), "t string, n long, absent long")
    assert sorted((r.record_no, r.t, r.n, r.absent) for r in found.collect()) == [
        (1, None, 1, None), (2, None, None, None), (3, "null text", None, None), (4, None, 7, None), (5, "2020-03-05T19:18:50.000Z", None, None)
    ]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_position(") == 3
