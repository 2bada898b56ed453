"""Raw feed payloads: validation, rejects with reasons, and flattening.

Payload text is parsed once into Spark's ``VARIANT`` type with
``try_parse_json`` (malformed or truncated text gives NULL instead of
failing the job), and typed values are pulled out with ``try_variant_get``.
A payload that cannot be used is not an error: it goes to a rejects table
with the first reason that applies, and the job continues with the rest.

Board payloads are ``(`` JSON ``)``: the first and last character are
dropped unconditionally, then the text must be a JSON object of the form
``{"flights": {direction: {yyyy-MM-dd: [record, ...]}}, "updated": ...}``.
Only the records filed under the crawl's own date are used.

Weather payloads are a JSON object with a ``weather`` list, ``main``,
``visibility``, ``wind``, ``clouds``, optional ``rain``/``snow``, ``dt`` and
``sys``; they are flattened into the 13-field observation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.parse import strict_json
from aerowx.schemas import DIRECTIONS, FLIGHT_RECORD_FIELDS

RECORD_DDL = "struct<" + ",".join(f"`{c}`:string" for c in FLIGHT_RECORD_FIELDS) + ">"


def _get(v: Column, path: str, type_ddl: str) -> Column:
    return F.try_variant_get(v, path, type_ddl)


def _is_object(v: Column) -> Column:
    return _get(v, "$", "map<string,variant>").isNotNull()


def _with_document(payloads: DataFrame, text: Column) -> DataFrame:
    """Add ``_doc``, the text as VARIANT.

    The detour through an array of one keeps the optimiser from copying the parser into
    every later expression on ``_doc``, so each payload is parsed once.
    """
    return payloads.select("*", F.explode(F.array(strict_json(text))).alias("_doc"))


def _crawl_date(fetched_at: str = "fetched_at") -> Column:
    """The crawl's own date as ``yyyy-MM-dd`` text."""
    return F.to_date(F.col(fetched_at)).cast("string")


# ------------------------------------------------------------------ board

def parse_board(payloads: DataFrame) -> DataFrame:
    """Add ``_doc``: the payload minus its first and last character, as VARIANT."""
    p = F.col("payload")
    inner = F.when(F.length(p) >= 2, F.expr("substring(payload, 2, length(payload) - 2)")).otherwise("")
    return _with_document(payloads, inner)


def _direction_lists(doc: Column, direction: str) -> Column:
    return _get(doc, f"$.flights.{direction}", "map<string,variant>")


def board_reject_reason(doc: Column, fetched_at: str = "fetched_at") -> Column:
    """First reason a parsed board payload cannot be used, NULL when accepted."""
    today = _crawl_date(fetched_at)
    has_today = F.lit(False)
    for d in DIRECTIONS:
        has_today = has_today | F.coalesce(F.map_contains_key(_direction_lists(doc, d), today),
                                           F.lit(False))
    return (F.when(~F.coalesce(_is_object(doc), F.lit(False)), F.lit("bad_json"))
             .when(_get(doc, "$.flights", "map<string,variant>").isNull(), F.lit("no_flights"))
             .when(~has_today, F.lit("no_today")))


def split_board_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``_doc``, rejected rows with ``reason``)."""
    parsed = parse_board(payloads).withColumn("_reason", board_reject_reason(F.col("_doc")))
    accepted = parsed.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = (parsed.filter(F.col("_reason").isNotNull())
                      .select("fetched_at", "payload", F.col("_reason").alias("reason")))
    return accepted, rejected


def board_shape(payloads: DataFrame) -> DataFrame:
    """Per payload: valid, updated, sorted direction keys and record count."""
    parsed = parse_board(payloads)
    doc = F.col("_doc")
    valid = F.coalesce(_is_object(doc), F.lit(False))
    flights = _get(doc, "$.flights", "map<string,variant>")

    def records_in_direction(dir_value: Column) -> Column:
        dates = _get(dir_value, "$", "map<string,variant>")
        per_date = F.transform(F.map_values(dates), lambda lst: F.coalesce(
            F.size(F.filter(_get(lst, "$", "array<variant>"), _is_object)), F.lit(0)))
        return F.coalesce(F.aggregate(per_date, F.lit(0), lambda a, b: a + b), F.lit(0))

    records = F.aggregate(F.transform(F.map_values(flights), records_in_direction),
                          F.lit(0), lambda a, b: a + b)
    return parsed.select(
        "fetched_at", valid.alias("valid"),
        F.when(valid, _get(doc, "$.updated", "string")).alias("updated"),
        F.when(valid, F.coalesce(F.sort_array(F.map_keys(flights)),
                                 F.array().cast("array<string>"))).alias("directions"),
        F.when(valid, F.coalesce(records, F.lit(0))).otherwise(F.lit(0)).cast("int").alias("records"))


def _today_records(doc: Column, direction: str, fetched_at: str = "fetched_at") -> Column:
    """``array<struct<direction, item>>`` of one direction's records for the crawl date."""
    lst = F.try_element_at(_direction_lists(doc, direction), _crawl_date(fetched_at))
    items = F.coalesce(_get(lst, "$", "array<variant>"), F.array().cast("array<variant>"))
    return F.transform(items, lambda x: F.struct(F.lit(direction).alias("direction"), x.alias("item")))


def board_today(accepted: DataFrame) -> DataFrame:
    """One row per record of the crawl date, both directions, repeats kept."""
    doc = F.col("_doc")
    both = F.concat(*[_today_records(doc, d) for d in DIRECTIONS])
    exploded = accepted.select("fetched_at", F.inline(both))
    records = exploded.filter(_is_object(F.col("item")))
    rec = _get(F.col("item"), "$", RECORD_DDL)
    return records.select("fetched_at", "direction",
                          *[rec[c].alias(c) for c in FLIGHT_RECORD_FIELDS])


def board_direction_records(accepted: DataFrame, direction: str) -> DataFrame:
    """One direction's records of the crawl date (all record fields, as text)."""
    items = _today_records(F.col("_doc"), direction)
    exploded = accepted.select("fetched_at", F.inline(items)).filter(_is_object(F.col("item")))
    rec = _get(F.col("item"), "$", RECORD_DDL)
    return exploded.select("fetched_at", "direction", *[rec[c].alias(c) for c in FLIGHT_RECORD_FIELDS])


def all_movements(accepted: DataFrame) -> DataFrame:
    """Arrivals and departures records in one table, matched by column name."""
    arrivals = board_direction_records(accepted, "arrivals")
    departures = board_direction_records(accepted, "departures")
    return arrivals.unionByName(departures, allowMissingColumns=True)


# ---------------------------------------------------------------- weather

# Fields without which an observation cannot be used.
WEATHER_REQUIRED = {
    "main.temp": "$.main.temp", "main.pressure": "$.main.pressure",
    "main.humidity": "$.main.humidity", "visibility": "$.visibility", "dt": "$.dt",
    "sys.sunrise": "$.sys.sunrise", "sys.sunset": "$.sys.sunset",
}


def parse_weather(payloads: DataFrame) -> DataFrame:
    return _with_document(payloads, F.col("payload"))


def weather_reject_reason(doc: Column) -> Column:
    """First reason a parsed weather payload cannot be used, NULL when accepted."""
    obj = _get(doc, "$", "map<string,variant>")
    weather = _get(doc, "$.weather", "array<variant>")
    missing = F.lit(False)
    for path in WEATHER_REQUIRED.values():
        missing = missing | _get(doc, path, "variant").isNull() | F.is_variant_null(
            F.coalesce(_get(doc, path, "variant"), F.parse_json(F.lit("null"))))
    return (F.when(obj.isNull(), F.lit("bad_json"))
             .when(F.size(F.map_keys(obj)) == 0, F.lit("empty"))
             .when(weather.isNull() | (F.size(weather) == 0), F.lit("no_weather"))
             .when(missing, F.lit("missing_field")))


def split_weather_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``_doc``, rejected rows with ``reason``)."""
    parsed = parse_weather(payloads).withColumn("_reason", weather_reject_reason(F.col("_doc")))
    accepted = parsed.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = (parsed.filter(F.col("_reason").isNotNull())
                      .select("fetched_at", "payload", F.col("_reason").alias("reason")))
    return accepted, rejected


def is_dark(dt: Column, sunrise: Column, sunset: Column) -> Column:
    """Dark unless ``sunrise <= dt <= sunset``; both ends count as light."""
    return ~dt.between(sunrise, sunset)


def sun_times(accepted: DataFrame) -> DataFrame:
    """Observation time, sunrise, sunset and the darkness flag."""
    doc = F.col("_doc")
    dt = _get(doc, "$.dt", "bigint")
    rise = _get(doc, "$.sys.sunrise", "bigint")
    sets = _get(doc, "$.sys.sunset", "bigint")
    return accepted.select("fetched_at", dt.alias("dt"), rise.alias("sunrise"),
                           sets.alias("sunset"), is_dark(dt, rise, sets).alias("is_dark"))


def flatten_weather(accepted: DataFrame) -> DataFrame:
    """The 13-field observation of each accepted payload (first weather entry)."""
    doc = F.col("_doc")
    dt = _get(doc, "$.dt", "bigint")
    return accepted.select(
        "fetched_at",
        F.coalesce(_get(doc, "$.weather[0].main", "string"), F.lit("")).alias("condition"),
        F.coalesce(_get(doc, "$.weather[0].description", "string"), F.lit("")).alias("condition_description"),
        _get(doc, "$.main.temp", "double").alias("temp"),
        _get(doc, "$.main.pressure", "int").alias("pressure"),
        _get(doc, "$.main.humidity", "int").alias("humidity"),
        _get(doc, "$.visibility", "int").alias("visibility"),
        F.coalesce(_get(doc, "$.wind.speed", "double"), F.lit(0.0)).alias("wind_speed"),
        _get(doc, "$.wind.deg", "int").alias("wind_direction"),
        F.coalesce(_get(doc, "$.clouds.all", "int"), F.lit(0)).alias("cloudiness"),
        F.coalesce(_get(doc, "$.rain['1h']", "double"), F.lit(0.0)).alias("rain"),
        F.coalesce(_get(doc, "$.snow['1h']", "double"), F.lit(0.0)).alias("snow"),
        is_dark(dt, _get(doc, "$.sys.sunrise", "bigint"), _get(doc, "$.sys.sunset", "bigint")).alias("is_dark"),
        dt.alias("timestamp"))
