"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pandas as pd

from aerowx import queries as q
from aerowx.sources import tables


def test_delay_quantiles_rank_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    staged = q.staged_flights(spark, data_dir).select("direction", "flightSCHED_DATE", "flightDIFF_TIME").toPandas()
    staged = staged.dropna(subset=["flightDIFF_TIME"])
    staged["month"] = staged["flightSCHED_DATE"].str[:7]
    got = q.approx_delay_quantiles(spark, data_dir).toPandas()
    assert len(got) == staged.groupby(["direction", "month"]).ngroups
    for _, row in got.iterrows():
        values = sorted(staged[(staged.direction == row.direction) & (staged.month == row.month)]
                        ["flightDIFF_TIME"].astype(int))
        n = len(values)
        assert row.n == n
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            target = quantile * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (row.direction, row.month, quantile)


def test_daily_distinct_flights_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = q.approx_daily_distinct_flights(spark, data_dir).toPandas()
    raw = tables.flight_snapshots(spark, data_dir).select("direction", "flightID", "badge_id").toPandas()
    raw = raw[raw.badge_id.str.fullmatch(r"[0-9]+", na=False)]
    raw["crawl_date"] = pd.to_datetime(raw.badge_id.astype("int64"), unit="s").dt.date
    exact = raw.groupby(["direction", "crawl_date"]).agg(snapshots=("flightID", "size"),
                                                         flights=("flightID", "nunique")).reset_index()
    merged = got.merge(exact, on=["direction", "crawl_date"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.snapshots_x == merged.snapshots_y).all()
    error = (merged.approx_flights - merged.flights).abs() / merged.flights
    assert (error <= 0.05).mean() >= 0.95


def test_seasonal_baseline_is_the_group_median(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = q.seasonal_delay_baseline(spark, data_dir).toPandas()
    staged = q.staged_flights(spark, data_dir).toPandas().dropna(
        subset=["flightSCHED_DATETIME", "flightDIFF_TIME"])
    assert len(got) == len(staged)
    keys = ["direction", "flight_number", "weekday", "sched_hour"]
    for _, group in got.groupby(keys):
        values = sorted(group["flightDIFF_TIME"].astype(int))
        baseline = int(group["baseline_delay"].iloc[0])
        assert (group["group_flights"] == len(values)).all()
        assert baseline in values
        ranks = [i + 1 for i, v in enumerate(values) if v == baseline]
        assert min(abs(r - 0.5 * len(values)) for r in ranks) <= 1
        assert ((group["flightDIFF_TIME"] - group["baseline_delay"]) == group["deviation"]).all()
