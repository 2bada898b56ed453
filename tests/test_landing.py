"""Landed files read back to exactly the rows that were landed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerowx.plans import jobs, landing, staging
from aerowx.schemas import FLIGHT_RECORD_FIELDS
from aerowx.session import table_path
from aerowx.sources import payloads, tables
from tests.compare import rows


def test_board_landing_round_trip(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out, summary = jobs.board_landing_job(spark, table_path(data_dir, "board_payloads"), scratch)
    back, quarantine = landing.read_landed_board(spark, out["landing"])
    assert quarantine.count() == 0
    accepted, _ = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))
    expected = payloads.board_today(accepted)
    cols = ["direction", *FLIGHT_RECORD_FIELDS]
    assert rows(back.select(*cols).toPandas()) == rows(expected.select(*cols).toPandas())
    from_files = back.groupBy("direction", "crawl_minute").agg(F.count(F.lit(1)).alias("records"))
    assert rows(from_files.toPandas()) == rows(summary.toPandas())


def test_weather_landing_round_trip(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    out, summary = jobs.weather_landing_job(spark, table_path(data_dir, "weather_payloads"), scratch)
    back, quarantine = landing.read_landed_weather(spark, out["landing"])
    assert quarantine.count() == 0
    accepted, _ = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))
    flat = payloads.flatten_weather(accepted).drop("fetched_at")
    assert rows(back.select(*flat.columns).toPandas()) == rows(flat.toPandas())
    from_files = back.groupBy("poll_minute").agg(F.count(F.lit(1)).alias("observations"))
    assert rows(from_files.toPandas()) == rows(summary.toPandas())


def test_landed_payloads_can_be_staged(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    jobs.board_landing_job(spark, table_path(data_dir, "board_payloads"), scratch)
    jobs.weather_landing_job(spark, table_path(data_dir, "weather_payloads"), scratch)
    staged = f"{scratch}/staged"
    out = jobs.stage_landed_files_job(spark, f"{scratch}/landing", staged)
    out |= jobs.stage_landed_weather_job(spark, f"{scratch}/landing", staged)
    accepted, _ = payloads.split_board_payloads(tables.board_payloads(spark, data_dir))
    expected = staging.stage_flights(payloads.board_today(accepted))
    got = spark.read.parquet(out["arrivals"]).unionByName(spark.read.parquet(out["departures"]))
    assert rows(got.toPandas()) == rows(expected.toPandas())
    observed, _ = payloads.split_weather_payloads(tables.weather_payloads(spark, data_dir))
    weather = staging.stage_typed_weather(payloads.flatten_weather(observed))
    assert rows(spark.read.parquet(out["weather"]).toPandas()) == rows(weather.toPandas())


def test_compaction_keeps_empty_dates(spark, data_root, scratch):
    some = tables.flight_snapshots(spark, os.path.join(data_root, "odd")).limit(20)
    some = some.withColumn("flightSCHED_DATE", F.lit(""))
    landing.compact_snapshots(some, f"{scratch}/log")
    assert {r.flightSCHED_DATE for r in landing.read_snapshot_log(spark, f"{scratch}/log").collect()} == {""}


def test_compaction_is_idempotent_and_incremental(spark, data_root, scratch):
    snapshots = tables.flight_snapshots(spark, os.path.join(data_root, "odd"))
    early = snapshots.filter(F.col("landed_at") < F.lit("2024-02-01").cast("timestamp_ntz"))
    late = snapshots.filter(~(F.col("landed_at") < F.lit("2024-02-01").cast("timestamp_ntz")))
    log = os.path.join(scratch, "log")
    landing.compact_snapshots(early, log)
    landing.compact_snapshots(early, log)
    assert landing.read_snapshot_log(spark, log).count() == early.count()
    landing.compact_snapshots(snapshots, log)
    back = landing.read_snapshot_log(spark, log)
    assert rows(back.toPandas()) == rows(snapshots.toPandas())
    assert late.count() + early.count() == snapshots.count()
