"""Every query with a SQL statement of its result equals DuckDB on that SQL.

Runs on the sf0.01 sample and on the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from aerowx import queries as q
from aerowx.plans import reference_sql as ref
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    (q.staged_flights, ref.STAGED_FLIGHTS_SQL),
    (q.staged_weather, ref.STAGED_WEATHER_SQL),
    (q.arrivals_with_nearest_weather, ref.ARRIVALS_NEAREST_WEATHER_SQL),
    (q.departures_with_nearest_weather, ref.DEPARTURES_NEAREST_WEATHER_SQL),
    (q.weather_at_actual_time, ref.WEATHER_AT_ACTUAL_TIME_SQL),
    (q.nearest_weather_within_tolerance, ref.NEAREST_WITHIN_TOLERANCE_SQL),
    (q.latest_weather_before_schedule, ref.WEATHER_ASOF_BACKWARD_SQL),
    (q.weather_hour_before_departure, ref.WEATHER_BEFORE_DEPARTURE_SQL),
    (q.latest_flight_snapshots, ref.LATEST_SNAPSHOT_SQL),
    (q.normalized_flight_snapshots, ref.FLIGHT_NORMALIZE_SQL),
    (q.normalized_weather_snapshots, ref.WEATHER_NORMALIZE_SQL),
    (q.snapshot_scheduled_datetimes, ref.SCHEDULED_DATETIME_SQL),
    (q.snapshot_status_datetimes, ref.STATUS_DATETIME_SQL),
    (q.snapshot_delays, ref.DELAY_MINUTES_SQL),
    (q.snapshot_delayed_flags, ref.IS_DELAYED_SQL),
    (q.weather_epoch_timestamps, ref.EPOCH_TO_TIMESTAMP_SQL),
    (q.deduplicated_weather, ref.WEATHER_DEDUP_SQL),
    (q.staged_weather_in_order, ref.TIME_ORDERED_SQL),
    (q.delay_rate_by_condition, ref.DELAY_RATE_BY_CONDITION_SQL),
    (q.delay_rate_by_hour, ref.DELAY_RATE_BY_HOUR_SQL),
    (q.delay_rate_by_airline, ref.DELAY_RATE_BY_AIRLINE_SQL),
    (q.delay_rate_by_port, ref.DELAY_RATE_BY_PORT_SQL),
    (q.delay_by_darkness, ref.DELAY_BY_DARKNESS_SQL),
    (q.delay_by_precipitation_band, ref.DELAY_BY_PRECIPITATION_BAND_SQL),
    (q.delay_by_wind_band, ref.DELAY_BY_WIND_BAND_SQL),
    (q.daily_delay_summary, ref.DAILY_DELAY_SUMMARY_SQL),
    (q.flight_number_punctuality, ref.FLIGHT_NUMBER_PUNCTUALITY_SQL),
    (q.delay_weather_correlation, ref.DELAY_WEATHER_CORRELATION_SQL),
    (q.delayed_vs_ontime_weather, ref.DELAYED_VS_ONTIME_WEATHER_SQL),
    (q.delay_rollup, ref.DELAY_ROLLUP_SQL),
    (q.top_delayed_flights, ref.TOP_DELAYED_FLIGHTS_SQL),
    (q.delay_histogram, ref.DELAY_HISTOGRAM_SQL),
    (q.delay_anomaly_days, ref.DELAY_ANOMALY_DAYS_SQL),
    (q.monthly_condition_report, ref.MONTHLY_CONDITION_REPORT_SQL),
    (q.airline_port_share, ref.AIRLINE_PORT_SHARE_SQL),
    (q.weather_hourly_summary, ref.WEATHER_HOURLY_SUMMARY_SQL),
    (q.weather_rolling_hour, ref.WEATHER_ROLLING_HOUR_SQL),
    (q.weather_gap_report, ref.WEATHER_GAP_REPORT_SQL),
    (q.weather_condition_episodes, ref.WEATHER_CONDITION_EPISODES_SQL),
    (q.weather_poll_coverage, ref.WEATHER_POLL_COVERAGE_SQL),
    (q.status_change_log, ref.STATUS_CHANGE_LOG_SQL),
    (q.gate_changes, ref.GATE_CHANGES_SQL),
    (q.status_time_revisions, ref.STATUS_TIME_REVISIONS_SQL),
    (q.flight_state_history, ref.FLIGHT_STATE_HISTORY_SQL),
    (q.late_snapshot_audit, ref.LATE_SNAPSHOT_AUDIT_SQL),
    (q.duplicate_snapshot_report, ref.DUPLICATE_SNAPSHOT_REPORT_SQL),
    (q.crawl_coverage, ref.CRAWL_COVERAGE_SQL),
    (q.flight_data_profile, ref.FLIGHT_DATA_PROFILE_SQL),
    (q.delay_episodes, ref.DELAY_EPISODES_SQL),
    (q.board_payload_shapes, ref.BOARD_PARSE_SQL),
    (q.rejected_board_payloads, ref.BOARD_PAYLOAD_REJECTS_SQL),
    (q.board_records_for_today, ref.BOARD_TODAY_SQL),
    (q.board_all_movements, ref.BOARD_TODAY_SQL),
    (q.rejected_weather_payloads, ref.WEATHER_PAYLOAD_REJECTS_SQL),
    (q.flattened_weather_payloads, ref.WEATHER_FLATTEN_SQL),
    (q.weather_payload_darkness, ref.IS_DARK_SQL),
    (q.flight_weather_dataset, ref.FLIGHT_WEATHER_DATASET_SQL),
    (q.enriched_csv_export, ref.ENRICHED_CSV_SQL),
    (q.pipe_csv_round_trip, ref.PIPE_CSV_SQL),
    (q.parquet_round_trip, ref.FLIGHT_SNAPSHOTS_SQL),
    (q.staged_arrivals_table, ref.STAGED_ARRIVALS_SQL),
    (q.board_snapshot_landing, ref.BOARD_SNAPSHOT_LANDING_SQL),
    (q.weather_snapshot_landing, ref.WEATHER_SNAPSHOT_LANDING_SQL),
    (q.compacted_snapshot_log, ref.FLIGHT_SNAPSHOTS_SQL),
    (q.weekday_hour_delay_profile, ref.WEEKDAY_HOUR_PROFILE_SQL),
    (q.airline_monthly_trend, ref.AIRLINE_MONTHLY_TREND_SQL),
    (q.condition_change_impact, ref.CONDITION_CHANGE_IMPACT_SQL),
    (q.forecast_accuracy, ref.FORECAST_ACCURACY_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, data_root, sample, query, sql):
    data_dir = os.path.join(data_root, sample)
    assert_same_rows(query(spark, data_dir), duckdb_result(sql, data_dir))
