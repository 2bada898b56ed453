"""Tables kept current batch by batch equal one full staging run, wherever a run stops."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from aerowx.operators import upsert
from aerowx.plans import merge, staging
from aerowx.schemas import FLIGHT_RECORD_FIELDS
from aerowx.sources import tables
from aerowx.sources.files import write_file
from aerowx.streaming import derived, incremental
from tests.compare import rows


def _same(left, right):
    columns = left.columns
    assert rows(left.toPandas()) == rows(right.select(*columns).toPandas())


def _halves(df):
    late = F.col("landed_at") >= F.lit("2024-02-15").cast("timestamp_ntz")
    return df.where(~late), df.where(late | F.col("landed_at").isNull())


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merged_flights_equal_a_full_run_in_any_order(spark, data_root, scratch, order):
    table = tables.flight_snapshots(spark, os.path.join(data_root, "odd"))
    parts = _halves(table)
    for part in (*order, order[0]):  # one batch comes twice
        merge.merge_flights(parts[part], f"{scratch}/t", part)
    _same(staging.stage_flights(table), merge.staged_flights(spark, f"{scratch}/t"))


def test_merged_weather_equals_a_full_run(spark, data_root, scratch):
    table = tables.weather_snapshots(spark, os.path.join(data_root, "odd"))
    for number, part in enumerate(_halves(table)):
        merge.merge_weather(part, f"{scratch}/t", number)
        merge.merge_landed_weather(part, f"{scratch}/landed", number)
    _same(staging.stage_weather(table), merge.staged_weather(spark, f"{scratch}/t"))
    _same(staging.dedup_weather(table), merge.landed_weather(spark, f"{scratch}/landed"))


def test_no_batches_and_empty_batches(spark, data_root, scratch):
    assert merge.staged_flights(spark, f"{scratch}/t").count() == 0
    table = tables.flight_snapshots(spark, os.path.join(data_root, "odd"))
    merge.merge_flights(table.limit(0), f"{scratch}/t", 0)
    assert merge.staged_flights(spark, f"{scratch}/t").count() == 0


def test_compaction_changes_no_row_even_if_it_stops(spark, data_root, scratch, monkeypatch):
    table = tables.flight_snapshots(spark, os.path.join(data_root, "odd"))
    for number, part in enumerate(_halves(table)):
        merge.merge_flights(part, f"{scratch}/t", number)

    def stop_part_way(kept, path, batch):
        kept.limit(3).write.parquet(f"{path}/batch={batch}")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(upsert, "write_batch", stop_part_way)
        with pytest.raises(KeyboardInterrupt):
            merge.compact_flights(spark, f"{scratch}/t")
    expected = staging.stage_flights(table)
    _same(expected, merge.staged_flights(spark, f"{scratch}/t"))
    needless = merge.compact_flights(spark, f"{scratch}/t")
    _same(expected, merge.staged_flights(spark, f"{scratch}/t"))
    left = [n for n in os.listdir(f"{scratch}/t") if n not in needless]
    assert len(needless) == 3 and len(left) == 1
    _same(expected, staging.stage_flights(upsert.read_batches(spark, f"{scratch}/t", merge.FLIGHT_ROWS, left)))


def test_enriched_flights_resume_after_a_stop(spark, data_root, scratch, monkeypatch):
    sample = os.path.join(data_root, "odd")
    feeds = {"flights": tables.flight_snapshots(spark, sample), "weather": tables.weather_snapshots(spark, sample)}
    run = (spark, f"{scratch}/flights", f"{scratch}/weather", f"{scratch}/work")
    for name, table in feeds.items():
        _halves(table)[0].write.parquet(f"{scratch}/{name}")
    derived.run_enriched(*run)
    for name, table in feeds.items():
        _halves(table)[1].write.mode("append").parquet(f"{scratch}/{name}")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental.merge, "merge_flights", stop)
        with pytest.raises(Exception):
            derived.run_enriched(*run)
    derived.run_enriched(*run)
    derived.run_enriched(spark, f"{scratch}/flights", f"{scratch}/weather", f"{scratch}/rebuilt")
    assert derived.enriched(spark, f"{scratch}/work").count() > 0
    _same(derived.enriched(spark, f"{scratch}/rebuilt"), derived.enriched(spark, f"{scratch}/work"))


def _snapshot(flight, landed, status_time, scheduled="10:00", status="DELAYED"):
    record = dict.fromkeys(FLIGHT_RECORD_FIELDS) | {
        "flightID": flight, "badge_id": "1", "flightFLT": "XX 1 ", "flightSCHED_DATE": "2024-01-05",
        "flightSCHED_TIME": scheduled, "flightSTATUS": status, "flightSTATUS_TIME": status_time}
    return record | {"direction": "arrivals", "source_file": "f", "landed_at": dt.datetime.fromisoformat(landed)}


def test_one_alert_per_flight_when_a_delay_ahead_is_first_announced(spark, scratch):
    # Board reports made up for the test, in two landings.
    landings = [
        [_snapshot("S1", "2024-01-05 08:00", "10:14"),      # 14 minutes are no delay
         _snapshot("S1", "2024-01-05 09:00:30", "10:20"),
         _snapshot("S1", "2024-01-05 09:10", "10:45"),
         _snapshot("S2", "2024-01-05 10:30", "10:30"),      # no longer ahead
         _snapshot("S3", "2024-01-05 08:00", None)],
        [_snapshot("S1", "2024-01-05 09:30", "11:00"),      # alerted before
         _snapshot("S2", "2024-01-05 10:31:59", "10:40"),
         _snapshot("S4", "2024-01-05 23:00", "00:30", "23:30")],
    ]
    schema = tables.FLIGHT_SNAPSHOT_SCHEMA
    for number, landed in enumerate(landings):
        values = [[row[name] for name in schema.names] for row in landed]
        spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for _ in range(2):  # the second run finds nothing new
            derived.run_delay_alerts(spark, f"{scratch}/in", f"{scratch}/work")
    got = {r.flightID: (str(r.alerted_at), r.announced_delay, r.notice_minutes)
           for r in derived.delay_alerts(spark, f"{scratch}/work").collect()}
    assert got == {"S1": ("2024-01-05 09:00:30", 20, 59), "S2": ("2024-01-05 10:31:59", 40, -31),
                   "S4": ("2024-01-05 23:00:00", 60, 30)}


def test_an_announced_delay_costs_few_date_parses(spark, scratch):
    spark.createDataFrame([], tables.FLIGHT_SNAPSHOT_SCHEMA).write.parquet(f"{scratch}/none")
    rows = spark.read.parquet(f"{scratch}/none")
    ahead = staging.add_flight_times(rows).where("flightIS_DELAYED and landed_at < flightSTATUS_DATETIME")
    condition = next(line for line in ahead._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line)
    assert condition.count("yyyy-MM-dd") <= 3


def test_new_landed_files_are_listed_by_few_tasks(spark, scratch):
    # One made-up flight in a file of its own.
    record = {"flightID": "S1", "badge_id": "1", "flightSCHED_DATE": "2024-01-05"}
    write_file(f"{scratch}/in/flights/arrivals/1.json", json.dumps([record]).encode())
    before, seen = spark.conf.get(incremental.LISTING_TASKS), []
    merge_flights = incremental.merge.merge_flights

    def watched(rows, path, batch):
        seen.append(int(rows.sparkSession.conf.get(incremental.LISTING_TASKS)))
        merge_flights(rows, path, batch)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(incremental.merge, "merge_flights", watched)
        incremental.run_landed_files(spark, f"{scratch}/in", f"{scratch}/work")
    assert seen == [min(int(before), 4 * spark.sparkContext.defaultParallelism)]
    assert spark.conf.get(incremental.LISTING_TASKS) == before
    assert [r.flightID for r in incremental.staged_flights(spark, f"{scratch}/work/flights").collect()] == ["S1"]
