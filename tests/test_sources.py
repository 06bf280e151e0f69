"""CSV dialects and document round trips."""

from __future__ import annotations

import os
import tempfile

from talkshelf.plans.catalog import CATALOG_SCHEMA, build_catalog
from talkshelf.plans.extracts import round_trip_documents
from talkshelf.sources.csv import read_csv_plain, read_csv_quoted
from test_catalog import frames

CSV = 'id,d,n\n1,"say ""hi"", ok",5\n2,"line one\nline two",6\n3,"",7\n,x,8\n'


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "x.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_quoted_dialect(spark):
    rows = read_csv_quoted(spark, _file(CSV)).collect()
    assert rows[0]["d"] == 'say "hi", ok'
    assert [r["id"] for r in rows if r["n"] == "7"] == ["3"]
    assert [r["d"] for r in rows if r["n"] == "7"] == [None]
    assert [r["id"] for r in rows if r["n"] == "8"] == [None]
    multi = read_csv_quoted(spark, _file(CSV), multiline=True).collect()
    assert [r["d"] for r in multi if r["id"] == "2"] == ["line one\nline two"]
    assert all(t == "string" for _, t in read_csv_quoted(spark, _file(CSV)).dtypes)


def test_plain_dialect_splits_doubled_quotes(spark):
    rows = read_csv_plain(spark, _file(CSV)).collect()
    first = [r for r in rows if r["id"] == "1"][0]
    assert first["d"] != 'say "hi", ok'
    escaped = read_csv_plain(spark, _file('id,tag\n1,"a \\"b\\", c"\n2, spaced \n')).collect()
    assert escaped[0]["tag"] == 'a "b", c'
    assert escaped[1]["tag"] == " spaced "


def _key(row) -> tuple:
    return tuple(str(v) for v in row)


def test_documents_round_trip_keeps_null_and_empty_apart(spark):
    docs = build_catalog(*frames(spark))
    folder = tempfile.mkdtemp(prefix="run-docs-")
    back = round_trip_documents(spark, docs, folder)
    assert sorted(map(_key, back.collect())) == sorted(map(_key, docs.collect()))
    # A rerun overwrites instead of appending.
    again = round_trip_documents(spark, docs, folder)
    assert again.count() == docs.count()
    assert back.schema.simpleString() == docs.select(*[c.split(" ")[0] for c in CATALOG_SCHEMA.split(", ")]).schema.simpleString()
