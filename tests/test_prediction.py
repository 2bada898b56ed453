"""Delay features, backtest, knock-on delays and the test of the weather's effect on small stated cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerowx.plans import causes, prediction
from aerowx.schemas import ENRICHED_COLUMNS, FLIGHT_SNAPSHOT_SCHEMA, STAGED_FLIGHT_COLUMNS, WEATHER_SNAPSHOT_SCHEMA


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def _snapshots(spark, rows):
    """Rows of (flightID, badge_id, time, status, status time, landed_at) as snapshots of arrivals on 10 January."""
    keys = ["flightID", "badge_id", "flightSCHED_TIME", "flightSTATUS", "flightSTATUS_TIME", "landed_at"]
    same = {"direction": "arrivals", "flightSCHED_DATE": "2024-01-10", "flightAIRLINE_NAME": "Air  One "}
    return spark.createDataFrame([{**same, **dict(zip(keys, row))} for row in rows], FLIGHT_SNAPSHOT_SCHEMA)


def _weather(spark, rows):
    """Rows of (observation time, condition, temp, landed_at) as snapshots."""
    keys = ["timestamp", "condition", "temp", "landed_at"]
    rows = [(int(t.replace(tzinfo=dt.timezone.utc).timestamp()), *rest) for t, *rest in rows]
    return spark.createDataFrame([dict(zip(keys, row)) for row in rows], WEATHER_SNAPSHOT_SCHEMA)


FLIGHTS = [
    ("S1", "100", "12:00", None, None, _at("10 08:00")),
    ("S1", "200", "12:00", "DELAYED", "12:20", _at("10 11:00")),  # landed exactly at the cutoff
    ("S1", "300", "12:00", "LANDED", "12:40", _at("10 12:45")),
    ("S2", "300", "09:00", "LANDED", "09:01", _at("10 09:05")),   # nothing known in time
    ("S3", "300", "23:00", None, None, _at("10 09:05")),           # no delay known at all
]
WEATHER = [
    (_at("10 10:00"), "Rain", "2", _at("10 10:05")), (_at("10 10:00"), "Rain", "1.5", _at("10 10:50")),
    (_at("10 09:00"), "Fog", "0", _at("10 10:55")),   # an older time that lands later
    (_at("10 10:30"), "Snow", "-1", _at("10 11:01")), (_at("09 22:00"), "Clear", "5", _at("09 22:01")),
]


def test_features_use_only_what_had_landed(spark):
    found = {r.flightID: r for r in prediction.features_before(_snapshots(spark, FLIGHTS), _weather(spark, WEATHER)).collect()}
    assert set(found) == {"S1", "S2"}
    one, two = found["S1"], found["S2"]
    assert (one.flightIS_DELAYED, one.flightSTATUS, one.announced_delay) == (True, "DELAYED", 20)
    assert (one.condition, one.temp, one.weather_timestamp) == ("Rain", 1.5, _at("10 10:00"))
    assert one.flightAIRLINE_NAME == "Air  One "
    assert (two.flightSTATUS, two.announced_delay, two.condition) == (None, None, "Clear")


def test_rows_after_the_cutoff_change_the_outcome_alone(spark):
    later = FLIGHTS + [("S1", "400", "12:00", "LANDED", "12:05", _at("12 00:00"))]
    weather = WEATHER + [(_at("10 10:00"), "Aaa", "9", _at("11 00:00"))] * 2
    before = prediction.features_before(_snapshots(spark, FLIGHTS), _weather(spark, WEATHER))
    after = prediction.features_before(_snapshots(spark, later), _weather(spark, weather))
    assert {r.flightID: r.flightIS_DELAYED for r in after.collect()} == {"S1": False, "S2": False}
    assert before.drop("flightIS_DELAYED").exceptAll(after.drop("flightIS_DELAYED")).isEmpty()
    empty = prediction.features_before(_snapshots(spark, FLIGHTS), _weather(spark, []))
    assert [r.condition for r in empty.collect()] == [None, None]


def _table(spark, names, rows):
    """Staged or enriched flights with the given values and NULL elsewhere."""
    kinds = {"flightDIFF_TIME": "int", "flightIS_DELAYED": "boolean", "flightSCHED_DATETIME": "timestamp_ntz",
             "flightSTATUS_DATETIME": "timestamp_ntz", "weather_timestamp": "timestamp_ntz", "timestamp": "long",
             "is_dark": "boolean", "temp": "double", "wind_speed": "double", "rain": "double", "snow": "double",
             "pressure": "int", "humidity": "int", "visibility": "int", "wind_direction": "int", "cloudiness": "int", "diff": "int"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names))


def test_backtest_learns_from_earlier_months_only(spark):
    rows = []
    for month in (1, 2, 3):
        for i in range(60):
            late = (i % 3 == 0) != (month == 3)  # the rule turns round in the last month
            values = {"direction": "arrivals" if i % 3 == 0 else "departures", "flightID": f"{month}-{i}",
                      "flightSCHED_DATETIME": dt.datetime(2024, month, 1 + i % 28, i % 24), "flightDIFF_TIME": 30 if late else 0,
                      "flightIS_DELAYED": late, "condition": "Rain", "temp": 1.0 + i, "wind_speed": 1.0, "rain": 0.0, "snow": 0.0,
                      "pressure": 1000, "humidity": 50, "visibility": 9, "wind_direction": 7, "cloudiness": 5, "is_dark": False}
            rows.append(tuple(values.get(c) for c in ENRICHED_COLUMNS))
    enriched = _table(spark, ENRICHED_COLUMNS, rows)
    second, third = prediction.backtest(enriched).orderBy("month").collect()
    assert (second.month, second.train_flights, second.flights, second.delayed) == ("2024-02", 60, 60, 20)
    assert (second.precision, second.recall, second.accuracy) == (1.0, 1.0, 1.0)
    assert second.baseline_accuracy == pytest.approx(2 / 3)
    assert (third.train_flights, third.predicted_delayed, third.true_positives, third.precision, third.accuracy) == (120, 20, 0, 0, 0)
    assert prediction.backtest(enriched.where("flightSCHED_DATETIME < '2024-02-01'")).isEmpty()


def test_knock_on_delay_follows_the_aircraft(spark):
    flights = [  # direction, id, time, delay
        ("arrivals", "A1", "10 08:00", 50), ("departures", "D0", "10 08:00", 5), ("departures", "D2", "10 09:00", 20),
        ("departures", "D1", "10 09:00", 30), ("departures", "D3", "10 10:00", 90), ("arrivals", "A2", "10 09:30", 5),
        ("arrivals", "A3", "10 09:40", 15), ("arrivals", "A4", "10 11:00", 99), ("departures", "D5", "11 06:00", 0)]
    rows = []
    for direction, key, time, delay in flights:
        values = {"direction": direction, "flightID": key, "flightSCHED_DATE": f"2024-01-{time[:2]}", "flightSCHED_DATETIME": _at(time),
                  "flightDIFF_TIME": delay, "flightIS_DELAYED": delay >= 15}
        rows.append(tuple(values.get(c) for c in STAGED_FLIGHT_COLUMNS))
    reports = [(d, k, "x00-abc ", _at("09 00:00")) for d, k, *_ in flights] + [
        ("departures", "D1", "X00-OLD", _at("08 00:00")), ("departures", "D2", None, _at("09 00:00")),
        ("arrivals", "A9", "", _at("09 00:00"))]
    reports = spark.createDataFrame(reports * 2, "direction string, flightID string, registration string, reported_at timestamp_ntz")
    weather = spark.createDataFrame([("Fog", _at("10 09:10"))], "condition string, timestamp timestamp_ntz")
    weather = weather.select(*[F.col(c) if c in weather.columns else F.lit(None).cast("string").alias(c)
                               for c in [*prediction.WEATHER_VALUE_COLUMNS, "timestamp"]])
    found = causes.delay_propagation(_table(spark, STAGED_FLIGHT_COLUMNS, rows), weather, reports).orderBy("arrival_id").collect()
    assert [tuple(r) for r in found] == [("A1", "D1", "X00-ABC", 50, 30, 30, "Fog"), ("A3", "D3", "X00-ABC", 15, 90, 15, "Fog")]


def test_effect_of_weather_within_strata(spark):
    rows = []
    # Airline, hour, condition, delayed and not delayed flights.
    for airline, hour, condition, late, fine in [("A", 8, "Rain", 6, 4), ("A", 8, "Clear", 3, 17), ("B", 9, "Rain", 5, 5),
                                                 ("B", 9, "Clear", 2, 8), ("C", 9, "Snow", 1, 0)]:
        for i in range(late + fine):
            values = {"direction": "arrivals", "flightID": f"{airline}{condition}{i}", "flightAIRLINE_NAME": airline, "condition": condition,
                      "flightSCHED_DATETIME": _at(f"10 {hour:02}:00"), "flightDIFF_TIME": 0, "flightIS_DELAYED": i < late}
            rows.append(tuple(values.get(c) for c in ENRICHED_COLUMNS))
    found = {r.condition: r for r in causes.weather_effect_test(_table(spark, ENRICHED_COLUMNS, rows)).collect()}
    rain = found["Rain"]
    assert (rain.flights, rain.delayed) == (20, 11)
    assert rain.odds_ratio == pytest.approx((6 * 17 / 30 + 5 * 8 / 20) / (4 * 3 / 30 + 5 * 2 / 20))
    surplus = 6 - 10 * 9 / 30 + 5 - 10 * 7 / 20
    variance = 10 * 20 * 9 * 21 / (900 * 29) + 10 * 10 * 7 * 13 / (400 * 19)
    assert 6.635 < surplus ** 2 / variance < 7.879  # the table's values for 0.01 and 0.005
    assert 0.005 < rain.p_value < 0.01 and found["Clear"].p_value == pytest.approx(rain.p_value)
    tail = spark.createDataFrame([(3.841459,), (surplus ** 2 / variance,), (None,)], "x double").select(causes.chi_square_tail("x"))
    assert [r[0] for r in tail.collect()] == [pytest.approx(0.05, abs=1e-6), pytest.approx(rain.p_value), None]
    assert (found["Snow"].odds_ratio, found["Snow"].p_value) == (None, None)


def test_payloads_are_parsed_once(spark):
    from aerowx.sources import payloads

    raw = spark.createDataFrame([(_at("10 00:00"), "{}")], "fetched_at timestamp_ntz, payload string")
    for split, flatten in ((payloads.split_weather_payloads, payloads.flatten_weather), (payloads.split_board_payloads, lambda d: d)):
        plan = flatten(split(raw)[0])._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parse_json") + plan.lower().count("parsejson") <= 3, plan
