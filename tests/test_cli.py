"""The submitted stage-flights job writes a Parquet table sorted by crawl time."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from aerowx import cli
from aerowx.plans import jobs
from aerowx.session import table_path


def test_stage_flights_job_writes_sorted_table(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "staged")
    jobs.stage_flights_job(spark, table_path(data_dir, "flight_snapshots"), out)
    df = spark.read.parquet(out)
    stamps = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".parquet")):
        stamps += pq.read_table(os.path.join(out, name), columns=["timestamp"]).column(0).to_pylist()
    assert len(stamps) == df.count()
    assert stamps == sorted(stamps, key=lambda v: (v is not None, v))
    assert df.count() == df.select("direction", "flightID").distinct().count()


def test_cli_parser_knows_the_jobs():
    parser = cli._parser()
    args = parser.parse_args(["stage-weather", "--input", "a", "--output", "b"])
    assert (args.job, args.input, args.output) == ("stage-weather", "a", "b")


def test_dataset_job_quarantines_rejected_payloads(spark, data_root, scratch):
    from aerowx.sources import payloads, tables

    data_dir = os.path.join(data_root, "odd")
    out = jobs.flight_weather_dataset_job(spark, table_path(data_dir, "board_payloads"),
                                          table_path(data_dir, "weather_payloads"), scratch)
    _, board_bad = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))
    _, weather_bad = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))
    assert spark.read.parquet(out["quarantine_board"]).count() == board_bad.count()
    assert spark.read.parquet(out["quarantine_weather"]).count() == weather_bad.count() > 0
    enriched = spark.read.parquet(out["enriched_flights"])
    staged = spark.read.parquet(out["staged_flights"])
    assert enriched.count() == staged.count()
    assert enriched.select("direction", "flightID").distinct().count() == enriched.count()
