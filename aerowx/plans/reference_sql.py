"""Reference SQL (DuckDB dialect) stating what the staging and join queries return.

Each constant is a complete query over the feed tables registered as views
under their own names.  The test suite runs them in DuckDB and compares
the results with the Spark plans; the nearest-time join is stated here as
the brute-force cross product it replaces.
"""

# Staged flights: latest snapshot per (direction, flightID) with derived times.
STAGED_FLIGHTS_SQL = r"""
WITH typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(badge_id, '[0-9]+') THEN TRY_CAST(badge_id AS BIGINT) END AS ts
  FROM flight_snapshots
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY direction, flightID
    ORDER BY ts DESC NULLS LAST, flightSTATUS_TIME DESC NULLS LAST,
             badge_id ASC NULLS LAST, flightFLT ASC NULLS LAST, flightPORT ASC NULLS LAST,
             flightIATA_PORT ASC NULLS LAST, flightAIRLINE_NAME ASC NULLS LAST,
             flightARRIVALHALLS ASC NULLS LAST, flightBELTS ASC NULLS LAST, flightGATE ASC NULLS LAST,
             flightDESKS ASC NULLS LAST, flightSCHED_DATE ASC NULLS LAST, flightSCHED_TIME ASC NULLS LAST,
             flightSTATUS ASC NULLS LAST, flightVIA ASC NULLS LAST) AS rn
  FROM typed
), kept AS (
  SELECT *,
    CASE WHEN regexp_full_match(flightSCHED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(flightSCHED_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN try_strptime(flightSCHED_DATE || ' ' || flightSCHED_TIME, '%Y-%m-%d %H:%M') END AS sched,
    CASE WHEN regexp_full_match(flightSCHED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(flightSTATUS_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN try_strptime(flightSCHED_DATE || ' ' || flightSTATUS_TIME, '%Y-%m-%d %H:%M')
              + CASE WHEN CAST(substr(flightSTATUS_TIME, 1, 2) AS INT) < 6
                     THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END END AS status
  FROM ranked WHERE rn = 1
)
SELECT direction, flightID, flightFLT, flightPORT, flightIATA_PORT, flightAIRLINE_NAME,
       flightARRIVALHALLS, flightBELTS, flightGATE, flightDESKS, flightSCHED_DATE, flightSCHED_TIME,
       ts AS "timestamp", flightVIA, flightSTATUS, flightSTATUS_TIME,
       CAST(NULL AS VARCHAR) AS flightSTATUSCLASS,
       status AS flightSTATUS_DATETIME, sched AS flightSCHED_DATETIME,
       CAST((epoch_us(status) - epoch_us(sched)) // 60000000 AS INT) AS flightDIFF_TIME,
       coalesce((epoch_us(status) - epoch_us(sched)) // 60000000 >= 15, false) AS flightIS_DELAYED
FROM kept
"""

_NUM = r"'-?[0-9]+(\.[0-9]+)?'"

# Staged weather: typed numbers, UTC timestamp, one row per observation time.
STAGED_WEATHER_SQL = rf"""
WITH typed AS (
  SELECT condition, condition_description,
         CASE WHEN regexp_full_match(temp, {_NUM}) THEN TRY_CAST(temp AS DOUBLE) END AS temp,
         pressure, humidity, visibility,
         CASE WHEN regexp_full_match(wind_speed, {_NUM}) THEN TRY_CAST(wind_speed AS DOUBLE) END AS wind_speed,
         wind_direction, cloudiness,
         CASE WHEN regexp_full_match(rain, {_NUM}) THEN TRY_CAST(rain AS DOUBLE) END AS rain,
         CASE WHEN regexp_full_match(snow, {_NUM}) THEN TRY_CAST(snow AS DOUBLE) END AS snow,
         is_dark, "timestamp" AS epoch
  FROM weather_snapshots
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY epoch
    ORDER BY condition ASC NULLS LAST, condition_description ASC NULLS LAST, temp ASC NULLS LAST,
             pressure ASC NULLS LAST, humidity ASC NULLS LAST, visibility ASC NULLS LAST,
             wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST, cloudiness ASC NULLS LAST,
             rain ASC NULLS LAST, snow ASC NULLS LAST, is_dark ASC NULLS LAST) AS rn
  FROM typed
)
SELECT condition, condition_description, temp, pressure, humidity, visibility, wind_speed,
       wind_direction, cloudiness, rain, snow, is_dark,
       make_timestamp(epoch * 1000000) AS "timestamp"
FROM ranked WHERE rn = 1
"""

# Staged weather from already typed observations (doubles, epoch seconds).
def _staged_typed_weather(source: str) -> str:
    return f"""
WITH typed AS (
  SELECT condition, condition_description, temp, pressure, humidity, visibility, wind_speed,
         wind_direction, cloudiness, rain, snow, is_dark, "timestamp" AS epoch FROM ({source})
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY epoch
    ORDER BY condition ASC NULLS LAST, condition_description ASC NULLS LAST, temp ASC NULLS LAST,
             pressure ASC NULLS LAST, humidity ASC NULLS LAST, visibility ASC NULLS LAST,
             wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST, cloudiness ASC NULLS LAST,
             rain ASC NULLS LAST, snow ASC NULLS LAST, is_dark ASC NULLS LAST) AS rn
  FROM typed
)
SELECT condition, condition_description, temp, pressure, humidity, visibility, wind_speed,
       wind_direction, cloudiness, rain, snow, is_dark,
       make_timestamp(epoch * 1000000) AS "timestamp"
FROM ranked WHERE rn = 1
"""


_WEATHER_COLS = ("w.condition, w.condition_description, w.temp, w.pressure, w.humidity, w.visibility, "
                 "w.wind_speed, w.wind_direction, w.cloudiness, w.rain, w.snow, w.is_dark")


def _nearest_sql(flight_filter: str, time_expr: str, flights_sql: str | None = None,
                 weather_sql: str | None = None) -> str:
    """Brute force: every flight against every observation, closest kept."""
    return f"""
WITH f AS (SELECT * FROM ({flights_sql or STAGED_FLIGHTS_SQL}) WHERE {flight_filter}),
w AS (SELECT * FROM ({weather_sql or STAGED_WEATHER_SQL}) WHERE "timestamp" IS NOT NULL),
pairs AS (
  SELECT f.*, {_WEATHER_COLS}, w."timestamp" AS weather_timestamp,
         abs(epoch_us({time_expr}) - epoch_us(w."timestamp")) AS dist,
         row_number() OVER (PARTITION BY f.direction, f.flightID
                            ORDER BY abs(epoch_us({time_expr}) - epoch_us(w."timestamp")),
                                     w."timestamp") AS rn
  FROM f JOIN w ON {time_expr} IS NOT NULL
)
SELECT * EXCLUDE (dist, rn), CAST(dist // 60000000 AS INT) AS diff FROM pairs WHERE rn = 1
UNION ALL
SELECT f.*, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM f WHERE {time_expr} IS NULL AND EXISTS (SELECT 1 FROM w)
"""


# Arrivals and departures with the observation nearest to the scheduled time.
ARRIVALS_NEAREST_WEATHER_SQL = _nearest_sql("direction = 'arrivals'", "f.flightSCHED_DATETIME")
DEPARTURES_NEAREST_WEATHER_SQL = _nearest_sql("direction = 'departures'", "f.flightSCHED_DATETIME")
ENRICHED_FLIGHTS_SQL = _nearest_sql("true", "f.flightSCHED_DATETIME")
# The same match against the status (actual) time.
WEATHER_AT_ACTUAL_TIME_SQL = _nearest_sql("true", "f.flightSTATUS_DATETIME")

# Nearest observation kept only within 30 minutes; every staged flight stays.
NEAREST_WITHIN_TOLERANCE_SQL = f"""
WITH e AS ({_nearest_sql("true", "f.flightSCHED_DATETIME")}),
f AS ({STAGED_FLIGHTS_SQL})
SELECT f.*,
       {", ".join(f"CASE WHEN e.diff * 60 <= 1800 AND abs(epoch_us(e.weather_timestamp) - epoch_us(f.flightSCHED_DATETIME)) <= 1800000000 THEN e.{c} END AS {c}" for c in ["condition", "condition_description", "temp", "pressure", "humidity", "visibility", "wind_speed", "wind_direction", "cloudiness", "rain", "snow", "is_dark", "weather_timestamp", "diff"])}
FROM f LEFT JOIN e ON f.direction = e.direction AND f.flightID = e.flightID
"""

# Latest observation at or before the scheduled time.
WEATHER_ASOF_BACKWARD_SQL = f"""
WITH f AS ({STAGED_FLIGHTS_SQL}),
w AS (SELECT * FROM ({STAGED_WEATHER_SQL}) WHERE "timestamp" IS NOT NULL),
pairs AS (
  SELECT f.direction, f.flightID, f.flightSCHED_DATETIME, {_WEATHER_COLS},
         w."timestamp" AS weather_timestamp,
         CAST((epoch_us(f.flightSCHED_DATETIME) - epoch_us(w."timestamp")) // 60000000 AS INT) AS lag_minutes,
         row_number() OVER (PARTITION BY f.direction, f.flightID ORDER BY w."timestamp" DESC) AS rn
  FROM f JOIN w ON w."timestamp" <= f.flightSCHED_DATETIME
)
SELECT f.direction, f.flightID, f.flightSCHED_DATETIME,
       p.condition, p.condition_description, p.temp, p.pressure, p.humidity, p.visibility,
       p.wind_speed, p.wind_direction, p.cloudiness, p.rain, p.snow, p.is_dark,
       p.weather_timestamp, p.lag_minutes
FROM f LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p
  ON f.direction = p.direction AND f.flightID = p.flightID
"""

# Mean weather over the hour before each departure's scheduled time.
WEATHER_BEFORE_DEPARTURE_SQL = f"""
WITH f AS (SELECT * FROM ({STAGED_FLIGHTS_SQL})
           WHERE direction = 'departures' AND flightSCHED_DATETIME IS NOT NULL),
w AS (SELECT * FROM ({STAGED_WEATHER_SQL}) WHERE "timestamp" IS NOT NULL)
SELECT f.flightID, f.flightSCHED_DATETIME, count(w."timestamp") AS observations,
       avg(w.temp) AS avg_temp, avg(w.wind_speed) AS avg_wind, max(w.rain) AS max_rain,
       bool_or(w.is_dark) AS any_dark
FROM f LEFT JOIN w ON w."timestamp" BETWEEN f.flightSCHED_DATETIME - INTERVAL 60 MINUTE
                                        AND f.flightSCHED_DATETIME
GROUP BY f.flightID, f.flightSCHED_DATETIME
"""


# ------------------------------------------------------------ per-snapshot

_TYPED_TS = r"CASE WHEN regexp_full_match(badge_id, '[0-9]+') THEN TRY_CAST(badge_id AS BIGINT) END"
_SCHED = r"""CASE WHEN regexp_full_match(flightSCHED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(flightSCHED_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN try_strptime(flightSCHED_DATE || ' ' || flightSCHED_TIME, '%Y-%m-%d %H:%M') END"""
_STATUS = r"""CASE WHEN regexp_full_match(flightSCHED_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(flightSTATUS_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN try_strptime(flightSCHED_DATE || ' ' || flightSTATUS_TIME, '%Y-%m-%d %H:%M')
              + CASE WHEN CAST(substr(flightSTATUS_TIME, 1, 2) AS INT) < 6
                     THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END END"""
_DELAY = f"CAST((epoch_us({_STATUS}) - epoch_us({_SCHED})) // 60000000 AS INT)"

# badge_id typed as the 64-bit crawl time.
FLIGHT_NORMALIZE_SQL = f"""
SELECT flightID, flightFLT, flightPORT, flightIATA_PORT, flightAIRLINE_NAME, flightARRIVALHALLS,
       flightBELTS, flightGATE, flightDESKS, flightSCHED_DATE, flightSCHED_TIME, flightSTATUS,
       flightSTATUS_TIME, flightVIA, direction, source_file, landed_at, {_TYPED_TS} AS "timestamp"
FROM flight_snapshots
"""

SCHEDULED_DATETIME_SQL = f"""
SELECT flightID, direction, badge_id, {_SCHED} AS flightSCHED_DATETIME FROM flight_snapshots
"""

STATUS_DATETIME_SQL = f"""
SELECT flightID, direction, badge_id, {_STATUS} AS flightSTATUS_DATETIME FROM flight_snapshots
"""

DELAY_MINUTES_SQL = f"""
SELECT flightID, direction, badge_id, {_DELAY} AS flightDIFF_TIME FROM flight_snapshots
"""

IS_DELAYED_SQL = f"""
SELECT flightID, direction, badge_id, coalesce({_DELAY} >= 15, false) AS flightIS_DELAYED
FROM flight_snapshots
"""

WEATHER_NORMALIZE_SQL = rf"""
SELECT "timestamp",
       CASE WHEN regexp_full_match(temp, {_NUM}) THEN TRY_CAST(temp AS DOUBLE) END AS temp,
       CASE WHEN regexp_full_match(wind_speed, {_NUM}) THEN TRY_CAST(wind_speed AS DOUBLE) END AS wind_speed,
       CASE WHEN regexp_full_match(rain, {_NUM}) THEN TRY_CAST(rain AS DOUBLE) END AS rain,
       CASE WHEN regexp_full_match(snow, {_NUM}) THEN TRY_CAST(snow AS DOUBLE) END AS snow,
       source_file, landed_at
FROM weather_snapshots
"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT "timestamp" AS epoch, make_timestamp("timestamp" * 1000000) AS "timestamp", source_file
FROM weather_snapshots
"""

# One landed weather row per observation time, smallest values first.
WEATHER_DEDUP_SQL = """
SELECT "timestamp", condition, condition_description, temp, pressure, humidity, visibility,
       wind_speed, wind_direction, cloudiness, rain, snow, is_dark
FROM (SELECT *, row_number() OVER (
        PARTITION BY "timestamp"
        ORDER BY condition ASC NULLS LAST, condition_description ASC NULLS LAST, temp ASC NULLS LAST,
                 pressure ASC NULLS LAST, humidity ASC NULLS LAST, visibility ASC NULLS LAST,
                 wind_speed ASC NULLS LAST, wind_direction ASC NULLS LAST, cloudiness ASC NULLS LAST,
                 rain ASC NULLS LAST, snow ASC NULLS LAST, is_dark ASC NULLS LAST) AS rn
      FROM weather_snapshots)
WHERE rn = 1
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT direction, flightID, "timestamp", flightFLT, flightPORT, flightIATA_PORT, flightAIRLINE_NAME,
       flightARRIVALHALLS, flightBELTS, flightGATE, flightDESKS, flightSCHED_DATE, flightSCHED_TIME,
       flightSTATUS, flightSTATUS_TIME, flightVIA
FROM ({STAGED_FLIGHTS_SQL})
"""

TIME_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp") AS position, *
FROM ({STAGED_WEATHER_SQL}) WHERE "timestamp" IS NOT NULL
"""

# ----------------------------------------------------------------- reports

_STATS = """count(*) AS flights, count(*) FILTER (WHERE flightIS_DELAYED) AS delayed,
       count(*) FILTER (WHERE flightIS_DELAYED) / count(*) AS delay_rate,
       avg(flightDIFF_TIME) AS avg_delay"""


def _by(expr: str, name: str) -> str:
    return f"""
SELECT direction, {expr} AS {name}, {_STATS}
FROM ({ENRICHED_FLIGHTS_SQL}) GROUP BY ALL
"""


DELAY_RATE_BY_CONDITION_SQL = _by("condition", "condition")
DELAY_RATE_BY_HOUR_SQL = _by("CAST(hour(flightSCHED_DATETIME) AS INT)", "sched_hour")
DELAY_RATE_BY_AIRLINE_SQL = _by("flightAIRLINE_NAME", "flightAIRLINE_NAME")
DELAY_RATE_BY_PORT_SQL = _by("flightIATA_PORT", "flightIATA_PORT")
DELAY_BY_DARKNESS_SQL = _by("is_dark", "is_dark")
DELAY_BY_PRECIPITATION_BAND_SQL = _by(
    "CASE WHEN rain + snow >= 4 THEN 'heavy' WHEN rain + snow >= 1 THEN 'moderate' "
    "WHEN rain + snow > 0 THEN 'light' WHEN rain + snow = 0 THEN 'none' END", "band")
DELAY_BY_WIND_BAND_SQL = _by(
    "CASE WHEN wind_speed >= 14 THEN 'gale' WHEN wind_speed >= 8 THEN 'strong' "
    "WHEN wind_speed >= 2 THEN 'breeze' WHEN wind_speed IS NOT NULL THEN 'calm' END", "band")
DAILY_DELAY_SUMMARY_SQL = _by("flightSCHED_DATE", "flightSCHED_DATE")

FLIGHT_NUMBER_PUNCTUALITY_SQL = rf"""
SELECT direction, regexp_replace(flightFLT, '\s+$', '') AS flight_number,
       count(DISTINCT flightID) AS flights, count(*) FILTER (WHERE flightIS_DELAYED) AS delayed,
       count(*) FILTER (WHERE flightIS_DELAYED) / count(DISTINCT flightID) AS delay_rate,
       avg(flightDIFF_TIME) AS avg_delay, max(flightDIFF_TIME) AS max_delay
FROM ({STAGED_FLIGHTS_SQL}) GROUP BY ALL
"""

_VARS = ["temp", "pressure", "humidity", "visibility", "wind_speed", "cloudiness", "rain", "snow"]
_LONG = " UNION ALL ".join(
    f"SELECT direction, flightIS_DELAYED, weather_timestamp, CAST(flightDIFF_TIME AS DOUBLE) AS d, "
    f"'{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM e" for v in _VARS)

DELAY_WEATHER_CORRELATION_SQL = f"""
WITH e AS ({ENRICHED_FLIGHTS_SQL}), l AS ({_LONG})
SELECT direction, variable,
       count(*) FILTER (WHERE d IS NOT NULL AND value IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE d IS NOT NULL AND value IS NOT NULL) >= 2
             AND var_pop(d) FILTER (WHERE d IS NOT NULL AND value IS NOT NULL) > 0
             AND var_pop(value) FILTER (WHERE d IS NOT NULL AND value IS NOT NULL) > 0
            THEN corr(d, value) FILTER (WHERE d IS NOT NULL AND value IS NOT NULL) END AS correlation
FROM l GROUP BY ALL
"""

DELAYED_VS_ONTIME_WEATHER_SQL = f"""
WITH e AS ({ENRICHED_FLIGHTS_SQL}), l AS ({_LONG})
SELECT direction, flightIS_DELAYED, variable, count(value) AS flights, avg(value) AS mean_value
FROM l WHERE weather_timestamp IS NOT NULL GROUP BY ALL
"""

DELAY_ROLLUP_SQL = f"""
SELECT CAST(3 - grouping(direction) - grouping(flightAIRLINE_NAME) - grouping(flightIATA_PORT) AS INT) AS level,
       direction, flightAIRLINE_NAME, flightIATA_PORT,
       count(*) AS flights, count(*) FILTER (WHERE flightIS_DELAYED) AS delayed
FROM ({STAGED_FLIGHTS_SQL})
GROUP BY ROLLUP (direction, flightAIRLINE_NAME, flightIATA_PORT)
"""

TOP_DELAYED_FLIGHTS_SQL = f"""
SELECT direction, flightSCHED_DATE, CAST(rank AS INT) AS rank, flightID, flightFLT, flightAIRLINE_NAME,
       flightDIFF_TIME
FROM (SELECT *, row_number() OVER (PARTITION BY direction, flightSCHED_DATE
                                   ORDER BY flightDIFF_TIME DESC, flightID) AS rank
      FROM ({STAGED_FLIGHTS_SQL}) WHERE flightDIFF_TIME IS NOT NULL)
WHERE rank <= 10
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT direction, CAST(floor(flightDIFF_TIME / 15) * 15 AS INT) AS bucket_start, count(*) AS flights
FROM ({STAGED_FLIGHTS_SQL}) WHERE flightDIFF_TIME IS NOT NULL GROUP BY ALL
"""

DELAY_ANOMALY_DAYS_SQL = f"""
WITH d AS (
  SELECT direction, flightSCHED_DATE, count(*) AS flights,
         count(*) FILTER (WHERE flightIS_DELAYED) / count(*) AS delay_rate
  FROM ({STAGED_FLIGHTS_SQL}) GROUP BY ALL
), s AS (
  SELECT *, avg(delay_rate) OVER (PARTITION BY direction) AS m,
            stddev_pop(delay_rate) OVER (PARTITION BY direction) AS sd
  FROM d
)
SELECT direction, flightSCHED_DATE, flights, delay_rate, (delay_rate - m) / sd AS z
FROM s WHERE sd > 0 AND abs(delay_rate - m) > 2 * sd
"""

MONTHLY_CONDITION_REPORT_SQL = f"""
WITH g AS (
  SELECT substr(flightSCHED_DATE, 1, 7) AS month, condition, {_STATS}
  FROM ({ENRICHED_FLIGHTS_SQL}) GROUP BY ALL
)
SELECT month, condition, flights, delay_rate, avg_delay,
       flights / sum(flights) OVER (PARTITION BY month) AS share
FROM g
"""

AIRLINE_PORT_SHARE_SQL = f"""
WITH g AS (
  SELECT direction, flightIATA_PORT, flightAIRLINE_NAME, count(*) AS flights
  FROM ({STAGED_FLIGHTS_SQL}) GROUP BY ALL
)
SELECT *, flights / sum(flights) OVER (PARTITION BY direction, flightIATA_PORT) AS share FROM g
"""

# ---------------------------------------------------------- weather series

_W = f"(SELECT * FROM ({STAGED_WEATHER_SQL}) WHERE \"timestamp\" IS NOT NULL)"

WEATHER_HOURLY_SUMMARY_SQL = f"""
WITH w AS (SELECT *, date_trunc('hour', "timestamp") AS hour_start FROM {_W}),
modes AS (
  SELECT hour_start, min(condition) FILTER (WHERE n = maxn) AS top_condition
  FROM (SELECT *, max(n) OVER (PARTITION BY hour_start) AS maxn
        FROM (SELECT hour_start, condition, count(*) AS n FROM w
              WHERE condition IS NOT NULL GROUP BY ALL))
  GROUP BY hour_start
)
SELECT w.hour_start, count(*) AS observations, avg(temp) AS avg_temp, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(wind_speed) AS avg_wind, max(rain) AS max_rain,
       max(snow) AS max_snow, count(*) FILTER (WHERE is_dark) / count(*) AS dark_share,
       any_value(modes.top_condition) AS top_condition
FROM w LEFT JOIN modes ON w.hour_start = modes.hour_start
GROUP BY w.hour_start
"""

WEATHER_ROLLING_HOUR_SQL = f"""
SELECT a."timestamp", count(*) AS window_count, avg(b.temp) AS avg_temp_1h,
       avg(b.wind_speed) AS avg_wind_1h, max(b.rain) AS max_rain_1h
FROM {_W} a JOIN {_W} b
  ON b."timestamp" > a."timestamp" - INTERVAL 60 MINUTE AND b."timestamp" <= a."timestamp"
GROUP BY a."timestamp"
"""

WEATHER_GAP_REPORT_SQL = f"""
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (SELECT lag("timestamp") OVER (ORDER BY "timestamp") AS gap_start, "timestamp" AS gap_end FROM {_W})
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 15 * 60000000
"""

WEATHER_CONDITION_EPISODES_SQL = f"""
WITH w AS (
  SELECT "timestamp", condition,
         CASE WHEN row_number() OVER (ORDER BY "timestamp") = 1
                OR lag(condition) OVER (ORDER BY "timestamp") IS DISTINCT FROM condition
              THEN 1 ELSE 0 END AS start
  FROM {_W}
), r AS (SELECT *, sum(start) OVER (ORDER BY "timestamp") AS run FROM w)
SELECT min("timestamp") AS episode_start, max("timestamp") AS episode_end,
       any_value(condition) AS condition, count(*) AS observations
FROM r GROUP BY run
"""

WEATHER_POLL_COVERAGE_SQL = """
WITH p AS (SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS obs_date, "timestamp"
           FROM weather_snapshots),
d AS (SELECT DISTINCT obs_date, "timestamp" FROM p),
g AS (SELECT obs_date, max(gap) AS max_gap
      FROM (SELECT obs_date, "timestamp" - lag("timestamp") OVER (PARTITION BY obs_date ORDER BY "timestamp") AS gap
            FROM d) GROUP BY obs_date)
SELECT p.obs_date, count(*) AS polls, count(DISTINCT p."timestamp") AS observations,
       count(*) - count(DISTINCT p."timestamp") AS repeated, any_value(g.max_gap) // 60 AS max_gap_minutes
FROM p JOIN g ON p.obs_date = g.obs_date GROUP BY p.obs_date
"""

# ------------------------------------------------------- history and feed

_SEQ = f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY direction, flightID, ts
      ORDER BY flightSTATUS_TIME DESC NULLS LAST, badge_id ASC NULLS LAST, flightFLT ASC NULLS LAST,
               flightPORT ASC NULLS LAST, flightIATA_PORT ASC NULLS LAST, flightAIRLINE_NAME ASC NULLS LAST,
               flightARRIVALHALLS ASC NULLS LAST, flightBELTS ASC NULLS LAST, flightGATE ASC NULLS LAST,
               flightDESKS ASC NULLS LAST, flightSCHED_DATE ASC NULLS LAST, flightSCHED_TIME ASC NULLS LAST,
               flightSTATUS ASC NULLS LAST, flightVIA ASC NULLS LAST) AS rn_seq
    FROM (SELECT *, {_TYPED_TS} AS ts FROM flight_snapshots))
  WHERE ts IS NOT NULL AND rn_seq = 1)"""

STATUS_CHANGE_LOG_SQL = f"""
SELECT direction, flightID, ts AS "timestamp", flightSTATUS, flightSTATUS_TIME, prev_status, prev_status_time
FROM (SELECT *, lag(flightSTATUS) OVER w AS prev_status, lag(flightSTATUS_TIME) OVER w AS prev_status_time,
             row_number() OVER w AS pos
      FROM {_SEQ} WINDOW w AS (PARTITION BY direction, flightID ORDER BY ts))
WHERE pos = 1 OR prev_status IS DISTINCT FROM flightSTATUS OR prev_status_time IS DISTINCT FROM flightSTATUS_TIME
"""

GATE_CHANGES_SQL = f"""
SELECT flightID, ts AS "timestamp", from_gate, flightGATE AS to_gate
FROM (SELECT *, lag(flightGATE) OVER (PARTITION BY direction, flightID ORDER BY ts) AS from_gate
      FROM {_SEQ} WHERE direction = 'departures' AND flightGATE IS NOT NULL)
WHERE from_gate IS NOT NULL AND from_gate <> flightGATE
"""

STATUS_TIME_REVISIONS_SQL = f"""
SELECT direction, flightID, count(*) AS reports,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> flightSTATUS_TIME) AS revisions,
       arg_min(flightSTATUS_TIME, ts) AS first_time, arg_max(flightSTATUS_TIME, ts) AS last_time
FROM (SELECT *, lag(flightSTATUS_TIME) OVER (PARTITION BY direction, flightID ORDER BY ts) AS prev
      FROM {_SEQ} WHERE regexp_full_match(flightSTATUS_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]'))
GROUP BY direction, flightID
"""

_STATE = ["flightFLT", "flightPORT", "flightIATA_PORT", "flightAIRLINE_NAME", "flightARRIVALHALLS",
          "flightBELTS", "flightGATE", "flightDESKS", "flightSCHED_DATE", "flightSCHED_TIME",
          "flightSTATUS", "flightSTATUS_TIME", "flightVIA"]

FLIGHT_STATE_HISTORY_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR ({" OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in _STATE)})
                 THEN 1 ELSE 0 END AS start
  FROM {_SEQ} WINDOW w AS (PARTITION BY direction, flightID ORDER BY ts)
), r AS (SELECT *, sum(start) OVER (PARTITION BY direction, flightID ORDER BY ts) AS run FROM s),
v AS (
  SELECT direction, flightID, run, min(ts) AS valid_from,
         {", ".join(f"arg_min({c}, ts) AS {c}" for c in _STATE)}
  FROM r GROUP BY direction, flightID, run
)
SELECT direction, flightID, valid_from,
       lead(valid_from) OVER (PARTITION BY direction, flightID ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY direction, flightID ORDER BY valid_from) IS NULL AS is_current,
       {", ".join(_STATE)}
FROM v
"""

LATE_SNAPSHOT_AUDIT_SQL = f"""
WITH s AS (SELECT DISTINCT direction, flightID, {_TYPED_TS} AS ts, landed_at, source_file
           FROM flight_snapshots WHERE {_TYPED_TS} IS NOT NULL)
SELECT a.direction, a.flightID, a.ts AS "timestamp", a.landed_at, a.source_file
FROM s a
WHERE EXISTS (SELECT 1 FROM s b WHERE b.direction = a.direction AND b.flightID = a.flightID
              AND b.ts > a.ts AND b.landed_at < a.landed_at)
"""

DUPLICATE_SNAPSHOT_REPORT_SQL = """
SELECT source_file, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows
FROM (SELECT *, count(*) AS n FROM flight_snapshots GROUP BY ALL) GROUP BY source_file
"""

CRAWL_COVERAGE_SQL = f"""
SELECT direction, make_timestamp(({_TYPED_TS} // 3600) * 3600 * 1000000) AS crawl_hour,
       count(*) AS snapshots, count(DISTINCT flightID) AS flights
FROM flight_snapshots WHERE {_TYPED_TS} IS NOT NULL GROUP BY ALL
"""

_PROFILE_COLS = ["flightID", "badge_id", "flightFLT", "flightPORT", "flightIATA_PORT",
                 "flightAIRLINE_NAME", "flightARRIVALHALLS", "flightBELTS", "flightGATE",
                 "flightDESKS", "flightSCHED_DATE", "flightSCHED_TIME", "flightSTATUS",
                 "flightSTATUS_TIME", "flightVIA", "direction", "source_file"]

FLIGHT_DATA_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS empties,
       count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INT) AS max_length
FROM flight_snapshots""" for c in _PROFILE_COLS)

DELAY_EPISODES_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR lag(flightIS_DELAYED) OVER w IS DISTINCT FROM flightIS_DELAYED
                 THEN 1 ELSE 0 END AS start
  FROM ({STAGED_FLIGHTS_SQL}) WHERE flightSCHED_DATETIME IS NOT NULL
  WINDOW w AS (PARTITION BY direction ORDER BY flightSCHED_DATETIME, flightID)
), r AS (SELECT *, sum(start) OVER (PARTITION BY direction ORDER BY flightSCHED_DATETIME, flightID) AS run FROM f)
SELECT direction, arg_min(flightID, (flightSCHED_DATETIME, flightID)) AS first_flight,
       min(flightSCHED_DATETIME) AS episode_start, max(flightSCHED_DATETIME) AS episode_end,
       count(*) AS flights, max(flightDIFF_TIME) AS max_delay
FROM r WHERE flightIS_DELAYED GROUP BY direction, run
"""

# ---------------------------------------------------------------- payloads

_BOARD = """(SELECT fetched_at, payload,
          CASE WHEN json_valid(CASE WHEN length(payload) >= 2 THEN substr(payload, 2, length(payload) - 2) ELSE '' END)
               THEN substr(payload, 2, length(payload) - 2) END AS body,
          strftime(fetched_at, '%Y-%m-%d') AS today
   FROM board_payloads)"""

_BOARD_OK = "(json_type(body) = 'OBJECT')"


def _has_today(direction: str) -> str:
    return (f"coalesce(json_type(body, '$.flights.{direction}') = 'OBJECT' "
            f"AND list_contains(json_keys(body, '$.flights.{direction}'), today), false)")


_BOARD_REASON = f"""CASE WHEN NOT coalesce({_BOARD_OK}, false) THEN 'bad_json'
       WHEN coalesce(json_type(body, '$.flights'), '') <> 'OBJECT' THEN 'no_flights'
       WHEN NOT ({_has_today('arrivals')} OR {_has_today('departures')}) THEN 'no_today' END"""

BOARD_PARSE_SQL = f"""
WITH b AS (SELECT *, coalesce({_BOARD_OK}, false) AS valid FROM {_BOARD})
SELECT fetched_at, valid,
       CASE WHEN valid THEN json_extract_string(body, '$.updated') END AS updated,
       CASE WHEN valid THEN CASE WHEN json_type(body, '$.flights') = 'OBJECT'
                                 THEN list_sort(json_keys(body, '$.flights')) ELSE [] END END AS directions,
       CAST(CASE WHEN valid THEN coalesce(len(list_filter(json_extract(body, '$.flights.*.*[*]'),
                                                          lambda x: json_type(x) = 'OBJECT')), 0)
                 ELSE 0 END AS INT) AS records
FROM b
"""

BOARD_PAYLOAD_REJECTS_SQL = f"""
SELECT fetched_at, payload, reason
FROM (SELECT *, {_BOARD_REASON} AS reason FROM {_BOARD}) WHERE reason IS NOT NULL
"""

_RECORD_COLS = ", ".join(f"json_extract_string(item, '$.{c}') AS {c}" for c in [
    "flightID", "badge_id", "flightFLT", "flightPORT", "flightIATA_PORT", "flightAIRLINE_NAME",
    "flightARRIVALHALLS", "flightBELTS", "flightGATE", "flightDESKS", "flightSCHED_DATE",
    "flightSCHED_TIME", "flightSTATUS", "flightSTATUS_TIME", "flightVIA"])

BOARD_TODAY_SQL = f"""
WITH acc AS (SELECT * FROM (SELECT *, {_BOARD_REASON} AS reason FROM {_BOARD}) WHERE reason IS NULL),
items AS (
  SELECT fetched_at, 'arrivals' AS direction,
         unnest(TRY_CAST(json_extract(json_extract(body, '$.flights.arrivals'), '$."' || today || '"') AS JSON[])) AS item
  FROM acc
  UNION ALL
  SELECT fetched_at, 'departures' AS direction,
         unnest(TRY_CAST(json_extract(json_extract(body, '$.flights.departures'), '$."' || today || '"') AS JSON[])) AS item
  FROM acc
)
SELECT fetched_at, direction, {_RECORD_COLS} FROM items WHERE json_type(item) = 'OBJECT'
"""

_WEATHER_REQUIRED = ["$.main.temp", "$.main.pressure", "$.main.humidity", "$.visibility", "$.dt",
                     "$.sys.sunrise", "$.sys.sunset"]

_WEATHER_SRC = "(SELECT fetched_at, payload, CASE WHEN json_valid(payload) THEN payload END AS j FROM weather_payloads)"

_WEATHER_REASON = f"""CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'bad_json'
       WHEN len(json_keys(j)) = 0 THEN 'empty'
       WHEN coalesce(json_type(j, '$.weather'), '') <> 'ARRAY'
            OR json_array_length(j, '$.weather') = 0 THEN 'no_weather'
       WHEN {" OR ".join(f"coalesce(json_type(j, '{p}'), 'NULL') = 'NULL'" for p in _WEATHER_REQUIRED)}
            THEN 'missing_field' END"""

WEATHER_PAYLOAD_REJECTS_SQL = f"""
SELECT fetched_at, payload, reason
FROM (SELECT *, {_WEATHER_REASON} AS reason FROM {_WEATHER_SRC}) WHERE reason IS NOT NULL
"""

_WEATHER_OK = f"(SELECT * FROM (SELECT *, {_WEATHER_REASON} AS reason FROM {_WEATHER_SRC}) WHERE reason IS NULL)"

WEATHER_FLATTEN_SQL = f"""
SELECT fetched_at,
       coalesce(json_extract_string(j, '$.weather[0].main'), '') AS condition,
       coalesce(json_extract_string(j, '$.weather[0].description'), '') AS condition_description,
       CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temp,
       CAST(json_extract(j, '$.main.pressure') AS INT) AS pressure,
       CAST(json_extract(j, '$.main.humidity') AS INT) AS humidity,
       CAST(json_extract(j, '$.visibility') AS INT) AS visibility,
       coalesce(CAST(json_extract(j, '$.wind.speed') AS DOUBLE), 0.0) AS wind_speed,
       CAST(json_extract(j, '$.wind.deg') AS INT) AS wind_direction,
       coalesce(CAST(json_extract(j, '$.clouds.all') AS INT), 0) AS cloudiness,
       coalesce(CAST(json_extract(j, '$.rain."1h"') AS DOUBLE), 0.0) AS rain,
       coalesce(CAST(json_extract(j, '$.snow."1h"') AS DOUBLE), 0.0) AS snow,
       NOT (CAST(json_extract(j, '$.dt') AS BIGINT)
            BETWEEN CAST(json_extract(j, '$.sys.sunrise') AS BIGINT)
                AND CAST(json_extract(j, '$.sys.sunset') AS BIGINT)) AS is_dark,
       CAST(json_extract(j, '$.dt') AS BIGINT) AS "timestamp"
FROM {_WEATHER_OK}
"""

IS_DARK_SQL = f"""
SELECT fetched_at, CAST(json_extract(j, '$.dt') AS BIGINT) AS dt,
       CAST(json_extract(j, '$.sys.sunrise') AS BIGINT) AS sunrise,
       CAST(json_extract(j, '$.sys.sunset') AS BIGINT) AS sunset,
       NOT (CAST(json_extract(j, '$.dt') AS BIGINT)
            BETWEEN CAST(json_extract(j, '$.sys.sunrise') AS BIGINT)
                AND CAST(json_extract(j, '$.sys.sunset') AS BIGINT)) AS is_dark
FROM {_WEATHER_OK}
"""


# ------------------------------------------------- jobs, sinks and landing

_SNAPSHOT_COLS = ("flightID, badge_id, flightFLT, flightPORT, flightIATA_PORT, flightAIRLINE_NAME, "
                  "flightARRIVALHALLS, flightBELTS, flightGATE, flightDESKS, flightSCHED_DATE, "
                  "flightSCHED_TIME, flightSTATUS, flightSTATUS_TIME, flightVIA, direction, source_file, "
                  "landed_at")

# Written and read back unchanged: the input rows themselves.
FLIGHT_SNAPSHOTS_SQL = f"SELECT {_SNAPSHOT_COLS} FROM flight_snapshots"

_STAGED_TEXT = ["direction", "flightID", "flightFLT", "flightPORT", "flightIATA_PORT",
                "flightAIRLINE_NAME", "flightARRIVALHALLS", "flightBELTS", "flightGATE", "flightDESKS",
                "flightSCHED_DATE", "flightSCHED_TIME", "flightVIA", "flightSTATUS",
                "flightSTATUS_TIME", "flightSTATUSCLASS"]


def _empty_as_null(sql: str, text_cols: list[str]) -> str:
    return f"SELECT * REPLACE ({', '.join(f'nullif({c}, {chr(39)}{chr(39)}) AS {c}' for c in text_cols)}) FROM ({sql})"


# Delimited round trips: equal except that empty text may read back as NULL.
PIPE_CSV_SQL = _empty_as_null(STAGED_FLIGHTS_SQL, _STAGED_TEXT)
ENRICHED_CSV_SQL = _empty_as_null(ENRICHED_FLIGHTS_SQL,
                                  _STAGED_TEXT + ["condition", "condition_description"])

STAGED_ARRIVALS_SQL = f"SELECT * FROM ({STAGED_FLIGHTS_SQL}) WHERE direction = 'arrivals'"

BOARD_SNAPSHOT_LANDING_SQL = f"""
SELECT direction, date_trunc('minute', fetched_at) AS crawl_minute, count(*) AS records
FROM ({BOARD_TODAY_SQL}) GROUP BY ALL
"""

WEATHER_SNAPSHOT_LANDING_SQL = f"""
SELECT date_trunc('minute', fetched_at) AS poll_minute, count(*) AS observations
FROM ({WEATHER_FLATTEN_SQL}) GROUP BY ALL
"""

_BOARD_FLIGHTS = STAGED_FLIGHTS_SQL.replace("FROM flight_snapshots", f"FROM ({BOARD_TODAY_SQL})")
_PAYLOAD_WEATHER = _staged_typed_weather(WEATHER_FLATTEN_SQL)

# Payloads to the enriched dataset: the same staging and match over payload rows.
FLIGHT_WEATHER_DATASET_SQL = _nearest_sql("true", "f.flightSCHED_DATETIME", _BOARD_FLIGHTS,
                                          _PAYLOAD_WEATHER)

# Delay statistics by scheduled weekday (1 = Monday) and hour.
WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT direction, CAST(isodow(flightSCHED_DATETIME) AS INT) AS weekday,
       CAST(hour(flightSCHED_DATETIME) AS INT) AS sched_hour, {_STATS}
FROM ({STAGED_FLIGHTS_SQL}) WHERE flightSCHED_DATETIME IS NOT NULL GROUP BY ALL
"""

# Monthly delay rate per airline with the change from its previous month.
AIRLINE_MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT direction, flightAIRLINE_NAME, substr(flightSCHED_DATE, 1, 7) AS month, {_STATS}
  FROM ({STAGED_FLIGHTS_SQL}) GROUP BY ALL
)
SELECT direction, flightAIRLINE_NAME, month, flights, delayed, delay_rate, avg_delay,
       delay_rate - lag(delay_rate) OVER (PARTITION BY direction, flightAIRLINE_NAME ORDER BY month)
         AS rate_change
FROM m
"""

# Flights whose hour before departure shows more than one condition versus one.
CONDITION_CHANGE_IMPACT_SQL = f"""
WITH f AS (SELECT * FROM ({STAGED_FLIGHTS_SQL}) WHERE flightSCHED_DATETIME IS NOT NULL),
w AS (SELECT * FROM ({STAGED_WEATHER_SQL}) WHERE "timestamp" IS NOT NULL),
per_flight AS (
  SELECT f.direction, f.flightID, any_value(f.flightIS_DELAYED) AS flightIS_DELAYED,
         any_value(f.flightDIFF_TIME) AS flightDIFF_TIME, count(w."timestamp") AS n,
         count(DISTINCT w.condition) AS conditions
  FROM f LEFT JOIN w ON w."timestamp" BETWEEN f.flightSCHED_DATETIME - INTERVAL 60 MINUTE
                                          AND f.flightSCHED_DATETIME
  GROUP BY f.direction, f.flightID
)
SELECT direction,
       CASE WHEN n = 0 THEN NULL WHEN conditions > 1 THEN 'changing' ELSE 'stable' END AS weather_state,
       {_STATS}
FROM per_flight GROUP BY ALL
"""

# Every forecast against every observation within half an hour, nearest kept.
FORECAST_ACCURACY_SQL = rf"""
WITH w AS (SELECT condition, temp, wind_speed, "timestamp" AS t FROM ({STAGED_WEATHER_SQL})),
f AS (
  SELECT issued_at, make_timestamp("timestamp" * 1000000) AS t, condition,
         TRY_CAST(temp AS DOUBLE) AS temp, TRY_CAST(wind_speed AS DOUBLE) AS wind_speed
  FROM weather_forecasts
  WHERE make_timestamp("timestamp" * 1000000) >= issued_at
  QUALIFY row_number() OVER (
    PARTITION BY issued_at, "timestamp"
    ORDER BY condition ASC NULLS LAST, condition_description ASC NULLS LAST, TRY_CAST(temp AS DOUBLE) ASC NULLS LAST,
             pressure ASC NULLS LAST, humidity ASC NULLS LAST, visibility ASC NULLS LAST,
             TRY_CAST(wind_speed AS DOUBLE) ASC NULLS LAST, wind_direction ASC NULLS LAST, cloudiness ASC NULLS LAST,
             TRY_CAST(rain AS DOUBLE) ASC NULLS LAST, TRY_CAST(snow AS DOUBLE) ASC NULLS LAST,
             is_dark ASC NULLS LAST) = 1
), pairs AS (
  SELECT f.issued_at, f.t, f.condition AS expected, w.condition, f.temp - w.temp AS temp,
         f.wind_speed - w.wind_speed AS wind
  FROM f JOIN w ON w.t BETWEEN f.t - INTERVAL 30 MINUTES AND f.t + INTERVAL 30 MINUTES
  QUALIFY row_number() OVER (PARTITION BY f.issued_at, f.t ORDER BY abs(epoch_us(w.t) - epoch_us(f.t)), w.t) = 1
), start AS (
  SELECT issued_at, (SELECT arg_max(condition, t) FROM w WHERE t <= issued_at) AS at_issue
  FROM (SELECT DISTINCT issued_at FROM f)
)
SELECT CAST((epoch_us(t) - epoch_us(issued_at)) // 86400000000 AS INT) AS days_ahead, count(*) AS forecasts,
       avg(CAST(coalesce(expected = condition, false) AS INT)) AS condition_hit_rate,
       avg(CAST(coalesce(at_issue = condition, false) AS INT)) AS persistence_hit_rate,
       avg(temp) AS temp_bias, avg(abs(temp)) AS temp_error, avg(abs(wind)) AS wind_error
FROM pairs JOIN start USING (issued_at) GROUP BY ALL
"""
