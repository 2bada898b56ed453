"""Explicit schemas and column lists of the feeds and staged tables.

Every read uses one of these schemas instead of inference: a batch in which
no flight has a status yet must still have a ``flightSTATUS_TIME`` column,
and a crawl time written as quoted text must not silently become NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields a flight-board record can carry, in landed-file order.
FLIGHT_RECORD_FIELDS = [
    "flightID", "badge_id", "flightFLT", "flightPORT", "flightIATA_PORT",
    "flightAIRLINE_NAME", "flightARRIVALHALLS", "flightBELTS", "flightGATE",
    "flightDESKS", "flightSCHED_DATE", "flightSCHED_TIME", "flightSTATUS",
    "flightSTATUS_TIME", "flightVIA",
]

# Board directions, which are also the landing sub-folders.
DIRECTIONS = ["arrivals", "departures"]

FLIGHT_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in FLIGHT_RECORD_FIELDS])

# flight_snapshots: the record fields plus where and when the file landed.
FLIGHT_SNAPSHOT_SCHEMA = T.StructType(
    FLIGHT_RECORD_SCHEMA.fields + [
        T.StructField("direction", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ])

# The 13 observation fields of a weather snapshot as the poller lands them:
# numbers that may be written as integers or decimals are kept as text.
FLIGHT_AIRCRAFT_SCHEMA = "flightID string, direction string, registration string, reported_at timestamp_ntz"

WEATHER_OBSERVATION_FIELDS = [
    "condition", "condition_description", "temp", "pressure", "humidity",
    "visibility", "wind_speed", "wind_direction", "cloudiness", "rain", "snow",
    "is_dark",
]

WEATHER_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("condition", T.StringType(), True),
    T.StructField("condition_description", T.StringType(), True),
    T.StructField("temp", T.StringType(), True),
    T.StructField("pressure", T.IntegerType(), True),
    T.StructField("humidity", T.IntegerType(), True),
    T.StructField("visibility", T.IntegerType(), True),
    T.StructField("wind_speed", T.StringType(), True),
    T.StructField("wind_direction", T.IntegerType(), True),
    T.StructField("cloudiness", T.IntegerType(), True),
    T.StructField("rain", T.StringType(), True),
    T.StructField("snow", T.StringType(), True),
    T.StructField("is_dark", T.BooleanType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
])

# Forecasts have the observation's fields, when they were made and what time they are for.
WEATHER_FORECAST_SCHEMA = T.StructType(
    [T.StructField("issued_at", T.TimestampNTZType()), *[f for f in WEATHER_SNAPSHOT_SCHEMA if f.name != "source_file"]])

WEATHER_TEXT_NUMBERS = ["temp", "wind_speed", "rain", "snow"]

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType(), True),
    T.StructField("payload", T.StringType(), True),
])

LANDING_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("size_bytes", T.LongType(), True),
])

# Staged flights: one row per (direction, flightID).
STAGED_FLIGHT_SCHEMA = T.StructType([
    T.StructField("direction", T.StringType(), True),
    T.StructField("flightID", T.StringType(), True),
    T.StructField("flightFLT", T.StringType(), True),
    T.StructField("flightPORT", T.StringType(), True),
    T.StructField("flightIATA_PORT", T.StringType(), True),
    T.StructField("flightAIRLINE_NAME", T.StringType(), True),
    T.StructField("flightARRIVALHALLS", T.StringType(), True),
    T.StructField("flightBELTS", T.StringType(), True),
    T.StructField("flightGATE", T.StringType(), True),
    T.StructField("flightDESKS", T.StringType(), True),
    T.StructField("flightSCHED_DATE", T.StringType(), True),
    T.StructField("flightSCHED_TIME", T.StringType(), True),
    T.StructField("timestamp", T.LongType(), True),
    T.StructField("flightVIA", T.StringType(), True),
    T.StructField("flightSTATUS", T.StringType(), True),
    T.StructField("flightSTATUS_TIME", T.StringType(), True),
    T.StructField("flightSTATUSCLASS", T.StringType(), True),
    T.StructField("flightSTATUS_DATETIME", T.TimestampNTZType(), True),
    T.StructField("flightSCHED_DATETIME", T.TimestampNTZType(), True),
    T.StructField("flightDIFF_TIME", T.IntegerType(), True),
    T.StructField("flightIS_DELAYED", T.BooleanType(), True),
])
STAGED_FLIGHT_COLUMNS = STAGED_FLIGHT_SCHEMA.fieldNames()

# Staged weather: one row per observation time.
STAGED_WEATHER_SCHEMA = T.StructType([
    T.StructField("condition", T.StringType(), True),
    T.StructField("condition_description", T.StringType(), True),
    T.StructField("temp", T.DoubleType(), True),
    T.StructField("pressure", T.IntegerType(), True),
    T.StructField("humidity", T.IntegerType(), True),
    T.StructField("visibility", T.IntegerType(), True),
    T.StructField("wind_speed", T.DoubleType(), True),
    T.StructField("wind_direction", T.IntegerType(), True),
    T.StructField("cloudiness", T.IntegerType(), True),
    T.StructField("rain", T.DoubleType(), True),
    T.StructField("snow", T.DoubleType(), True),
    T.StructField("is_dark", T.BooleanType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
])
STAGED_WEATHER_COLUMNS = STAGED_WEATHER_SCHEMA.fieldNames()
WEATHER_VALUE_COLUMNS = STAGED_WEATHER_COLUMNS[:-1]

# Enriched flights: the staged flight, its matched observation and distance.
ENRICHED_COLUMNS = STAGED_FLIGHT_COLUMNS + WEATHER_VALUE_COLUMNS + ["weather_timestamp", "diff"]

# One-line descriptions used as column comments of the external tables.
FLIGHT_COLUMN_COMMENTS = {
    "direction": "Board list the flight came from: arrivals or departures",
    "flightID": "Dated movement id; the natural key of a flight",
    "flightFLT": "Reusable flight number as shown on the board",
    "flightPORT": "Name of the other airport",
    "flightIATA_PORT": "Three-letter code of the other airport",
    "flightAIRLINE_NAME": "Airline name",
    "flightARRIVALHALLS": "Arrival hall (arrivals only)",
    "flightBELTS": "Baggage belt (arrivals only)",
    "flightGATE": "Gate (departures only)",
    "flightDESKS": "Check-in desks (departures only)",
    "flightSCHED_DATE": "Scheduled local date, yyyy-MM-dd",
    "flightSCHED_TIME": "Scheduled local time, HH:mm",
    "timestamp": "Crawl time of the kept snapshot, epoch seconds",
    "flightVIA": "Stopover, if any",
    "flightSTATUS": "Reported status",
    "flightSTATUS_TIME": "Reported status time, HH:mm",
    "flightSTATUSCLASS": "Status class (never reported by the board)",
    "flightSTATUS_DATETIME": "Status datetime, rolled to the next day before 06:00",
    "flightSCHED_DATETIME": "Scheduled datetime",
    "flightDIFF_TIME": "Delay in minutes, status minus scheduled",
    "flightIS_DELAYED": "True when the delay is at least 15 minutes",
}

WEATHER_COLUMN_COMMENTS = {
    "condition": "Main weather condition",
    "condition_description": "Condition description",
    "temp": "Temperature, degrees Celsius",
    "pressure": "Pressure, hPa",
    "humidity": "Relative humidity, percent",
    "visibility": "Visibility, metres",
    "wind_speed": "Wind speed, m/s",
    "wind_direction": "Wind direction, degrees",
    "cloudiness": "Cloud cover, percent",
    "rain": "Rain in the last hour",
    "snow": "Snow in the last hour",
    "is_dark": "True outside sunrise to sunset",
    "timestamp": "Observation time, UTC",
}
