"""Sinks round-trip invented values exactly; landed files read back whole."""

from __future__ import annotations

import datetime as dt
import os

from aerowx.sources import sinks
from aerowx.sources.landing import read_flight_records

SCHEMA = "name string, n bigint, x double, t timestamp_ntz, ok boolean"
ROWS = [("pipe|inside", 1, 1.5, dt.datetime(2024, 1, 1, 10, 0, 5), True),
        ("trailing space ", 2, -0.25, None, False),
        (" leading", None, None, dt.datetime(2024, 2, 29, 23, 59, 59), None),
        ('quote " and, comma', 3, 1e-7, None, True),
        ("line\nbreak Ærø", 4, 2.0, None, False),
        (None, 5, 3.0, None, True)]


def test_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for sep in ("|", ","):
        path = os.path.join(scratch, f"out{ord(sep)}")
        sinks.write_delimited(df, path, sep=sep, single_file=True)
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == 1
        raw = open(os.path.join(path, files[0]), "rb").read()
        assert b"\x00" not in raw
        back = sinks.read_delimited(spark, path, df.schema, sep=sep)
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_parquet_modes(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "pq")
    sinks.write_parquet(df, path)
    try:
        sinks.write_parquet(df, path)
        raised = False
    except Exception:
        raised = True
    assert raised
    sinks.write_parquet(df, path, mode="append")
    assert spark.read.parquet(path).count() == 2 * len(ROWS)
    sinks.write_parquet(df, path, mode="overwrite", single_file=True)
    assert spark.read.parquet(path).count() == len(ROWS)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_json_array_scan_tree(spark, scratch):
    # Invented landed files: compact, indented, empty, truncated, nested folders.
    files = {
        "a/2024/01/01/00.15.json": '[{"flightID": "S1", "badge_id": 1704067265}, {"flightID": "S2"}]',
        "a/2024/01/02/00.15.json": '[\n  {\n    "flightID": "S3",\n    "flightFLT": "X1 "\n  }\n]',
        "b/2024/01/01/01.15.json": "[]",
        "b/2024/01/01/02.15.json": '[{"flightID": "S4"}, {"flightID": "S',
    }
    for rel, body in files.items():
        target = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(body)
    rows, quarantine = read_flight_records(spark, scratch)
    got = sorted((r["flightID"], r["badge_id"], r["flightFLT"], r["path"]) for r in rows.collect())
    assert got == [("S1", "1704067265", None, "a/2024/01/01/00.15.json"),
                   ("S2", None, None, "a/2024/01/01/00.15.json"),
                   ("S3", None, "X1 ", "a/2024/01/02/00.15.json")]
    assert [r["path"] for r in quarantine.collect()] == ["b/2024/01/01/02.15.json"]
