"""Board wall time to UTC, checked against zoneinfo for a whole year."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from aerowx.plans.enrichment import with_board_time_as_utc

UTC = ZoneInfo("UTC")


def later_utc(local: dt.datetime, zone: ZoneInfo) -> dt.datetime:
    """The later of the two readings of a wall time (they differ only at zone changes)."""
    readings = [local.replace(tzinfo=zone, fold=f).astimezone(UTC).replace(tzinfo=None) for f in (0, 1)]
    return max(readings)


@pytest.mark.parametrize("zone_name", ["Europe/Berlin", "America/New_York", "UTC"])
def test_whole_year_every_quarter_hour(spark, zone_name):
    zone = ZoneInfo(zone_name)
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=15 * i) for i in range(366 * 96)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, local timestamp_ntz")
    got = {r["id"]: r["utc"] for r in with_board_time_as_utc(df, "local", zone_name, "utc").collect()}
    for i, t in enumerate(times):
        assert got[i] == (None if t is None else later_utc(t, zone)), t
