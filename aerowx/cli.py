"""Command line for the submitted jobs: ``spark-submit aerowx/cli.py <job> ...``.

Each job reads its input locations and writes its output locations; see
:mod:`aerowx.plans.jobs` and :mod:`aerowx.streaming`.
"""

from __future__ import annotations

import argparse
import sys

from aerowx.plans import jobs
from aerowx.session import build_session
from aerowx.streaming import incremental


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="aerowx", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("stage-flights", help="flight snapshots -> staged flights (Parquet)")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("stage-weather", help="weather snapshots -> staged weather (Parquet)")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("flight-weather-dataset", help="raw payloads -> staged tables and enriched dataset")
    s.add_argument("--board", required=True)
    s.add_argument("--weather", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("stage-landed-files", help="landed JSON-array files -> staged arrivals/departures")
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("land-board", help="board payloads -> landed JSON-array files")
    s.add_argument("--board", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("land-weather", help="weather payloads -> landed JSON-array files")
    s.add_argument("--weather", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("compact", help="append a landed snapshot slice to the partitioned log")
    s.add_argument("--input", required=True)
    s.add_argument("--log", required=True)

    s = sub.add_parser("incremental-flights", help="merge newly landed snapshot files into staged flights")
    s.add_argument("--landing", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoint", required=True)

    s = sub.add_parser("incremental-weather", help="merge newly landed weather files into staged weather")
    s.add_argument("--landing", required=True)
    s.add_argument("--store", required=True)
    s.add_argument("--checkpoint", required=True)

    s = sub.add_parser("stage-landed-weather", help="landed JSON-array files -> staged weather")
    s.add_argument("--landing", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("enrich", help="staged tables -> enriched arrivals and departures (CSV)")
    for name in ("--arrivals", "--departures", "--weather", "--output"):
        s.add_argument(name, required=True)

    s = sub.add_parser("incremental-landed", help="stage flights and weather from new landed JSON files")
    s.add_argument("--landing", required=True)
    s.add_argument("--work", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"aerowx-{args.job}")
    if args.job == "stage-flights":
        jobs.stage_flights_job(spark, args.input, args.output)
    elif args.job == "stage-weather":
        jobs.stage_weather_job(spark, args.input, args.output)
    elif args.job == "flight-weather-dataset":
        jobs.flight_weather_dataset_job(spark, args.board, args.weather, args.output)
    elif args.job == "stage-landed-files":
        jobs.stage_landed_files_job(spark, args.landing, args.output)
    elif args.job == "land-board":
        jobs.board_landing_job(spark, args.board, args.output)
    elif args.job == "land-weather":
        jobs.weather_landing_job(spark, args.weather, args.output)
    elif args.job == "compact":
        jobs.compaction_job(spark, args.input, args.log)
    elif args.job == "incremental-flights":
        incremental.run_flight_staging(spark, args.landing, args.store, args.checkpoint)
    elif args.job == "incremental-weather":
        incremental.run_weather_staging(spark, args.landing, args.store, args.checkpoint)
    elif args.job == "stage-landed-weather":
        jobs.stage_landed_weather_job(spark, args.landing, args.output)
    elif args.job == "enrich":
        jobs.enrich_staged_tables_job(spark, args.arrivals, args.departures, args.weather, args.output)
    elif args.job == "incremental-landed":
        incremental.run_landed_files(spark, args.landing, args.work)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
