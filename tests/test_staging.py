"""Staging edge cases on small invented snapshot rows."""

from __future__ import annotations

import datetime as dt


from aerowx.plans import staging
from aerowx.schemas import FLIGHT_SNAPSHOT_SCHEMA, WEATHER_SNAPSHOT_SCHEMA

FIELDS = FLIGHT_SNAPSHOT_SCHEMA.fieldNames()
LANDED = dt.datetime(2024, 1, 1, 12, 0)


def snapshot(flight, badge, date="2024-01-01", sched="10:00", status_time=None, **extra):
    row = {c: None for c in FIELDS}
    row.update(flightID=flight, badge_id=badge, flightFLT="XX1 ", flightPORT="Port",
               flightIATA_PORT="PRT", flightAIRLINE_NAME="Air", flightSCHED_DATE=date,
               flightSCHED_TIME=sched, flightSTATUS_TIME=status_time, direction="arrivals",
               source_file="f.json", landed_at=LANDED)
    row.update(extra)
    return tuple(row[c] for c in FIELDS)


def stage(spark, rows, partitions=2):
    df = spark.createDataFrame(rows, FLIGHT_SNAPSHOT_SCHEMA).repartition(partitions)
    return {r["flightID"]: r for r in staging.stage_flights(df).collect()}


def test_delays_and_threshold(spark):
    got = stage(spark, [snapshot("A", "1", status_time="10:14"), snapshot("B", "1", status_time="10:15"),
                        snapshot("C", "1", status_time="09:40"), snapshot("D", "1", sched="12:40",
                                                                          status_time="12:54"),
                        snapshot("E", "1", sched="15:05", status_time="14:45")])
    assert {k: (v["flightDIFF_TIME"], v["flightIS_DELAYED"]) for k, v in got.items()} == {
        "A": (14, False), "B": (15, True), "C": (-20, False), "D": (14, False), "E": (-20, False)}


def test_missing_or_malformed_times(spark):
    got = stage(spark, [snapshot("A", "1", status_time=None), snapshot("B", "1", status_time=""),
                        snapshot("C", "1", sched="9:05", status_time="10:00"),
                        snapshot("D", "1", sched="09.05", status_time="10:00"),
                        snapshot("E", "1", status_time="24:00")])
    for key in "ABE":
        assert got[key]["flightSTATUS_DATETIME"] is None
        assert got[key]["flightDIFF_TIME"] is None and got[key]["flightIS_DELAYED"] is False
    for key in "CD":
        assert got[key]["flightSCHED_DATETIME"] is None and got[key]["flightDIFF_TIME"] is None


def test_rollover_rules(spark):
    got = stage(spark, [snapshot("A", "1", date="2023-12-31", sched="23:50", status_time="00:20"),
                        snapshot("B", "1", sched="06:05", status_time="05:59"),
                        snapshot("C", "1", sched="06:05", status_time="06:00")])
    assert got["A"]["flightSTATUS_DATETIME"] == dt.datetime(2024, 1, 1, 0, 20)
    assert got["A"]["flightDIFF_TIME"] == 30
    assert got["B"]["flightDIFF_TIME"] == 1434
    assert got["C"]["flightDIFF_TIME"] == -5


def test_latest_crawl_wins_whole_row(spark):
    got = stage(spark, [snapshot("A", "100", flightGATE="07", status_time="10:00"),
                        snapshot("A", "200", status_time="10:05"),
                        snapshot("A", "x", status_time="11:00"),
                        snapshot("A", "", status_time="11:00")])
    assert got["A"]["timestamp"] == 200 and got["A"]["flightGATE"] is None
    assert got["A"]["flightSTATUS_TIME"] == "10:05"


def test_tie_rule_independent_of_partitioning(spark):
    rows = [snapshot("A", "100", status_time="10:00", flightPORT="Zeta"),
            snapshot("A", "100", status_time="10:00", flightPORT="Alpha"),
            snapshot("A", "100", status_time=None, flightPORT="Aaa"),
            snapshot("A", "100", status_time="10:00", flightPORT=None)]
    results = {stage(spark, rows * 2, p)["A"]["flightPORT"] for p in (1, 3, 7)}
    assert results == {"Alpha"}


def test_badge_beyond_32_bits_and_text_kept(spark):
    got = stage(spark, [snapshot("A", "4102444800", flightFLT="AB12 ", flightPORT="Nørhavn ")])
    assert got["A"]["timestamp"] == 4102444800
    assert got["A"]["flightFLT"] == "AB12 " and got["A"]["flightPORT"] == "Nørhavn "


def weather_row(epoch, temp="1", condition="Clear", **extra):
    row = dict(timestamp=epoch, condition=condition, condition_description="clear", temp=temp,
               pressure=1000, humidity=50, visibility=10000, wind_speed="2", wind_direction=None,
               cloudiness=0, rain="0", snow="0", is_dark=False, source_file="w.json", landed_at=LANDED)
    row.update(extra)
    return tuple(row[c] for c in WEATHER_SNAPSHOT_SCHEMA.fieldNames())


def test_weather_numbers_dedup_and_epoch(spark):
    rows = [weather_row(1669383432, temp="-4.72"), weather_row(1669383432, temp="-4.7"),
            weather_row(1669383432, temp="x"), weather_row(1669386092, temp="2", rain="0.25"),
            weather_row(1669386092, temp="2", rain="")]
    df = spark.createDataFrame(rows, WEATHER_SNAPSHOT_SCHEMA).repartition(3)
    got = sorted(staging.stage_weather(df).collect(), key=lambda r: r["timestamp"])
    assert [r["timestamp"] for r in got] == [dt.datetime(2022, 11, 25, 13, 37, 12),
                                             dt.datetime(2022, 11, 25, 14, 21, 32)]
    assert got[0]["temp"] == -4.72
    assert got[1]["rain"] == 0.25 and got[1]["temp"] == 2.0


def test_epoch_conversion_ignores_session_zone(spark):
    from aerowx.functions.timefn import epoch_seconds_to_ntz, ntz_to_micros
    df = spark.createDataFrame([(1711846800,), (1711852200,)], "e long")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Europe/Berlin", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(epoch_seconds_to_ntz("e").alias("t"))
                             .select("t", (ntz_to_micros("t") / 1_000_000).cast("long").alias("back"))
                             .collect())
        assert results[0] == results[1] == results[2]
        assert [r["back"] for r in results[0]] == [1711846800, 1711852200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_staging_plan_prunes_columns_and_limits_before_shuffle(spark, data_root):
    from aerowx.sources import tables
    df = staging.stage_flights(tables.flight_snapshots(spark, f"{data_root}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert plan.count("WindowGroupLimit") >= 1 or "Partial" in plan
