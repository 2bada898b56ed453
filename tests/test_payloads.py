"""Payload validation and flattening on invented payloads (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from aerowx.schemas import PAYLOAD_SCHEMA
from aerowx.sources import payloads

FETCHED = dt.datetime(2024, 1, 2, 7, 15, 40)


def board(obj) -> str:
    return "(" + json.dumps(obj) + ")"


REC = {"badge_id": "1704179163", "flightID": "S1", "flightFLT": "VW7988 ", "flightPORT": "Nørhavn",
       "flightSCHED_DATE": "2024-01-02", "flightSCHED_TIME": "22:55"}


def test_board_reasons_and_today(spark):
    rows = [(FETCHED, board({"flights": {"arrivals": {"2024-01-02": [REC, REC], "2024-01-03": [REC]},
                                         "departures": {"2024-01-02": []}}, "updated": "x"})),
            (FETCHED, json.dumps({"flights": {}})),
            (FETCHED, "({\"flights\": {\"arr"),
            (FETCHED, "()"), (FETCHED, "({})"),
            (FETCHED, board({"flights": {"arrivals": {"2024-01-03": [REC]}}})),
            (FETCHED, board({"flights": {"departures": {"2024-01-02": []}}}))]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    accepted, rejected = payloads.split_board_payloads(df)
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad_json", "bad_json", "bad_json", "no_flights", "no_today"]
    today = payloads.board_today(accepted).collect()
    assert len(today) == 2 and {r["direction"] for r in today} == {"arrivals"}
    assert today[0]["flightFLT"] == "VW7988 " and today[0]["flightPORT"] == "Nørhavn"
    shapes = {r["records"]: r for r in payloads.board_shape(df.limit(1)).collect()}
    assert shapes[3]["directions"] == ["arrivals", "departures"] and shapes[3]["updated"] == "x"


def weather(**overrides) -> str:
    doc = {"weather": [{"main": "Rain", "description": "light rain"}, {"main": "Mist"}],
           "main": {"temp": -4, "pressure": 989, "humidity": 66}, "visibility": 4098,
           "wind": {"speed": 3.5, "deg": 297}, "clouds": {"all": 39}, "rain": {"1h": 0.4},
           "dt": 1704073700, "sys": {"sunrise": 1704073700, "sunset": 1704100000}}
    for key, value in overrides.items():
        if value is ...:
            doc.pop(key, None)
        else:
            doc[key] = value
    return json.dumps(doc)


def test_weather_reasons_and_defaults(spark):
    rows = [(FETCHED, weather()), (FETCHED, "{}"), (FETCHED, "{\"weather\": ["), (FETCHED, ""),
            (FETCHED, weather(weather=[])), (FETCHED, weather(weather=...)),
            (FETCHED, weather(visibility=None)), (FETCHED, weather(main={"temp": 1, "pressure": 2})),
            (FETCHED, weather(wind=None, clouds=..., rain={"3h": 2}, dt=1704073699))]
    df = spark.createDataFrame(rows, PAYLOAD_SCHEMA)
    accepted, rejected = payloads.split_weather_payloads(df)
    assert sorted(r["reason"] for r in rejected.collect()) == [
        "bad_json", "bad_json", "empty", "missing_field", "missing_field", "no_weather", "no_weather"]
    flat = sorted(payloads.flatten_weather(accepted).collect(), key=lambda r: r["timestamp"])
    assert len(flat) == 2
    bare, full = flat
    assert (full["condition"], full["temp"], full["wind_speed"], full["rain"], full["is_dark"]) == (
        "Rain", -4.0, 3.5, 0.4, False)
    assert (bare["wind_speed"], bare["wind_direction"], bare["cloudiness"], bare["rain"], bare["is_dark"]) == (
        0.0, None, 0, 0.0, True)
