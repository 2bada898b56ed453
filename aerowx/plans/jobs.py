"""Submitted jobs: read from input locations, write tables to output locations.

Each job is a function of a SparkSession and paths; :mod:`aerowx.cli` runs
them with ``spark-submit``.
Staged tables are written sorted by their time column; rejected payloads
and unreadable files go to quarantine tables next to the outputs.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.plans import enrichment, landing, staging
from aerowx.schemas import (
    DIRECTIONS,
    ENRICHED_COLUMNS,
    FLIGHT_COLUMN_COMMENTS,
    STAGED_FLIGHT_SCHEMA,
    STAGED_WEATHER_SCHEMA,
    WEATHER_COLUMN_COMMENTS,
)
from aerowx.sources import catalog, payloads, sinks, tables
from aerowx.sources.landing import read_flight_records, read_weather_records


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def write_staged_flights(staged: DataFrame, path: str, mode: str = "overwrite") -> None:
    sinks.write_parquet(staged.orderBy("timestamp", "direction", "flightID"), path, mode=mode)


def write_staged_weather(staged: DataFrame, path: str, mode: str = "overwrite") -> None:
    sinks.write_parquet(staged.orderBy("timestamp"), path, mode=mode)


def stage_flights_job(spark: SparkSession, input_path: str, output_path: str,
                      mode: str = "overwrite") -> None:
    """Snapshots (Parquet, all-text schema) to the staged flights table."""
    staged = staging.stage_flights(tables.read_flight_snapshots(spark, input_path))
    write_staged_flights(staged, output_path, mode)


def stage_weather_job(spark: SparkSession, input_path: str, output_path: str,
                      mode: str = "overwrite") -> None:
    """Weather snapshots (Parquet) to the staged weather table."""
    staged = staging.stage_weather(tables.read_weather_snapshots(spark, input_path))
    write_staged_weather(staged, output_path, mode)


def flight_weather_dataset_job(spark: SparkSession, board_path: str, weather_path: str,
                               output_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Raw board and weather payloads to staged tables and the enriched dataset.

    Writes ``quarantine_board``, ``quarantine_weather``, ``staged_flights``,
    ``staged_weather`` and ``enriched_flights`` under ``output_dir``.
    """
    out = {name: _join(output_dir, name) for name in
           ["quarantine_board", "quarantine_weather", "staged_flights", "staged_weather",
            "enriched_flights"]}
    board_ok, board_bad = payloads.split_board_payloads(tables.read_payloads(spark, board_path))
    weather_ok, weather_bad = payloads.split_weather_payloads(tables.read_payloads(spark, weather_path))
    sinks.write_parquet(board_bad, out["quarantine_board"], mode=mode)
    sinks.write_parquet(weather_bad, out["quarantine_weather"], mode=mode)

    flights = staging.stage_flights(payloads.board_today(board_ok))
    weather = staging.stage_typed_weather(payloads.flatten_weather(weather_ok))
    write_staged_flights(flights, out["staged_flights"], mode)
    write_staged_weather(weather, out["staged_weather"], mode)

    staged_f = tables.spark_read_parquet(spark, out["staged_flights"], STAGED_FLIGHT_SCHEMA)
    staged_w = tables.spark_read_parquet(spark, out["staged_weather"], STAGED_WEATHER_SCHEMA)
    enriched = enrichment.enriched_flights(staged_f, staged_w)
    sinks.write_parquet(enriched, out["enriched_flights"], mode=mode)
    return out


def stage_landed_files_job(spark: SparkSession, landing_root: str, output_dir: str,
                           mode: str = "overwrite") -> dict[str, str]:
    """Landed flight files (``flights/<direction>/...``) to staged tables per direction.

    Each direction's folder is read recursively with an explicit schema;
    unreadable files are written to ``quarantine`` with their path.
    """
    out = {"quarantine": _join(output_dir, "quarantine")}
    quarantines = []
    for direction in DIRECTIONS:
        root = _join(_join(landing_root, "flights"), direction)
        rows, bad = read_flight_records(spark, root)
        quarantines.append(bad.withColumn("path", F.concat(F.lit(f"flights/{direction}/"), F.col("path"))))
        staged = staging.stage_flights(rows.withColumn("direction", F.lit(direction)))
        out[direction] = _join(output_dir, direction)
        write_staged_flights(staged, out[direction], mode)
    sinks.write_parquet(quarantines[0].unionByName(quarantines[1]), out["quarantine"], mode=mode)
    return out


def stage_landed_weather_job(spark: SparkSession, landing_root: str, output_dir: str,
                             mode: str = "overwrite") -> dict[str, str]:
    """Landed weather files (``weather/...``) to the staged weather table, sorted by time.

    Unreadable files are written to ``quarantine_weather`` with their path.
    """
    out = {name: _join(output_dir, name) for name in ("weather", "quarantine_weather")}
    rows, bad = read_weather_records(spark, _join(landing_root, "weather"))
    write_staged_weather(staging.stage_weather(rows), out["weather"], mode)
    sinks.write_parquet(bad, out["quarantine_weather"], mode=mode)
    return out


def enrich_staged_tables_job(spark: SparkSession, arrivals: str, departures: str, weather: str, output_dir: str,
                             mode: str = "overwrite") -> DataFrame:
    """Join stored staged tables on demand; write arrivals and departures as CSV.

    Only the three tables are read.  Returns both outputs read back.
    """
    observed = tables.spark_read_parquet(spark, weather, STAGED_WEATHER_SCHEMA).where("timestamp is not null")
    written = []
    for name, path in ((DIRECTIONS[0], arrivals), (DIRECTIONS[1], departures)):
        flights = tables.spark_read_parquet(spark, path, STAGED_FLIGHT_SCHEMA)
        written.append(export_enriched_csv(spark, enrichment.enriched_flights(flights, observed),
                                           _join(output_dir, name), mode))
    return written[0].unionByName(written[1])


def export_enriched_csv(spark: SparkSession, enriched: DataFrame, output_dir: str,
                        mode: str = "overwrite", single_file: bool = False) -> DataFrame:
    """Write the enriched dataset as comma-separated text; return it read back."""
    sinks.write_delimited(enriched.select(*ENRICHED_COLUMNS), output_dir, sep=",", mode=mode,
                          single_file=single_file)
    return sinks.read_delimited(spark, output_dir, enriched.select(*ENRICHED_COLUMNS).schema, sep=",")


def declare_staged_tables(spark: SparkSession, staged_dir: str, database: str = "aerowx") -> dict[str, str]:
    """Declare ``arrivals``, ``departures`` and ``weather`` over a staged folder.

    ``staged_dir`` holds the ``arrivals``, ``departures`` and ``weather``
    Parquet folders.
    """
    names = {}
    for direction in DIRECTIONS:
        names[direction] = catalog.declare_external_table(
            spark, direction, STAGED_FLIGHT_SCHEMA, FLIGHT_COLUMN_COMMENTS,
            _join(staged_dir, direction), database, f"Staged {direction}, one row per flight")
    names["weather"] = catalog.declare_external_table(
        spark, "weather", STAGED_WEATHER_SCHEMA, WEATHER_COLUMN_COMMENTS,
        _join(staged_dir, "weather"), database, "Staged weather, one row per observation time")
    return names


def write_staged_folders(spark: SparkSession, data_dir: str, staged_dir: str) -> None:
    """Stage both feeds of ``data_dir`` into per-direction and weather folders."""
    flights = staging.stage_flights(tables.flight_snapshots(spark, data_dir))
    for direction in DIRECTIONS:
        write_staged_flights(flights.filter(F.col("direction") == direction),
                             _join(staged_dir, direction))
    write_staged_weather(staging.stage_weather(tables.weather_snapshots(spark, data_dir)),
                         _join(staged_dir, "weather"))


def compaction_job(spark: SparkSession, input_path: str, log_dir: str) -> None:
    """Append a landed snapshot slice (Parquet) to the compacted snapshot log."""
    landing.compact_snapshots(tables.read_flight_snapshots(spark, input_path), log_dir)




def board_landing_job(spark: SparkSession, board_path: str, output_dir: str,
                      mode: str = "overwrite") -> tuple[dict[str, str], DataFrame]:
    """Board payloads to landed snapshot files; rejected payloads to quarantine.

    Returns the output folders and the summary of the written files.
    """
    out = {"quarantine": _join(output_dir, "quarantine"), "landing": _join(output_dir, "landing/flights")}
    accepted, rejected = payloads.split_board_payloads(tables.read_payloads(spark, board_path))
    sinks.write_parquet(rejected, out["quarantine"], mode=mode)
    return out, landing.land_board_snapshots(accepted, out["landing"])


def weather_landing_job(spark: SparkSession, weather_path: str, output_dir: str,
                        mode: str = "overwrite") -> tuple[dict[str, str], DataFrame]:
    """Weather payloads to landed observation files; rejected payloads to quarantine.

    Returns the output folders and the summary of the written files.
    """
    out = {"quarantine": _join(output_dir, "quarantine"), "landing": _join(output_dir, "landing/weather")}
    accepted, rejected = payloads.split_weather_payloads(tables.read_payloads(spark, weather_path))
    sinks.write_parquet(rejected, out["quarantine"], mode=mode)
    return out, landing.land_weather_snapshots(accepted, out["landing"])
