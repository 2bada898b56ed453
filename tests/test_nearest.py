"""Nearest-time and as-of joins against a brute-force search.

Random observation series (with gaps, clusters, equidistant pairs and a
single observation) and random query times (with NULLs, repeats and times
far outside the series) are matched by the operator and by checking every
observation in Python.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerowx.operators.nearest import CellIndex, attach_by_time

BASE = dt.datetime(2024, 1, 1)


def _series(rng: random.Random, n: int) -> list[int]:
    times, t = set(), 0
    for _ in range(n):
        t += rng.choice([1, 60, 300, 300, 600, 3600, 86_400 * rng.randint(1, 5)])
        times.add(t)
    return sorted(times)


def _queries(rng: random.Random, obs: list[int], n: int) -> list[int | None]:
    lo, hi = (obs[0], obs[-1]) if obs else (0, 86_400)
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.1:
            out.append(None)
        elif kind < 0.2 and len(obs) > 1:
            i = rng.randrange(len(obs) - 1)
            mid = (obs[i] + obs[i + 1]) / 2
            out.append(int(mid) if mid == int(mid) else obs[i])
        elif kind < 0.3:
            out.append(rng.choice([lo - 86_400 * 30, hi + 86_400 * 30]))
        else:
            out.append(rng.randint(lo - 7200, hi + 7200))
    return out


def _nearest(q: int, obs: list[int]) -> int:
    return min(obs, key=lambda t: (abs(q - t), t))


def _backward(q: int, obs: list[int]) -> int | None:
    before = [t for t in obs if t <= q]
    return max(before) if before else None


def _ts(seconds: int | None):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("mode", ["nearest", "backward"])
def test_matches_brute_force(spark, seed, mode):
    rng = random.Random(seed)
    obs = _series(rng, rng.choice([1, 2, 40, 200]))
    queries = _queries(rng, obs, 300)
    right = spark.createDataFrame([(_ts(t), float(i)) for i, t in enumerate(obs)],
                                  "obs_time timestamp_ntz, value double").repartition(3)
    left = spark.createDataFrame([(i, _ts(q)) for i, q in enumerate(queries)],
                                 "id int, q timestamp_ntz").repartition(4)
    index = CellIndex.of(right, "obs_time", ["value"])
    got = {r["id"]: (r["weather_timestamp"], r["diff"])
           for r in attach_by_time(left, index, "q", mode=mode).collect()}
    assert len(got) == len(queries)
    for i, q in enumerate(queries):
        if q is None:
            assert got[i] == (None, None)
            continue
        t = _nearest(q, obs) if mode == "nearest" else _backward(q, obs)
        expected = (_ts(t), None if t is None else abs(q - t) // 60)
        assert got[i] == expected, (q, obs[:5])


def test_tolerance_and_empty_observations(spark):
    right = spark.createDataFrame([(_ts(0), 1.0), (_ts(7200), 2.0)], "obs_time timestamp_ntz, value double")
    left = spark.createDataFrame([(1, _ts(1700)), (2, _ts(1900)), (3, None)], "id int, q timestamp_ntz")
    index = CellIndex.of(right, "obs_time", ["value"])
    got = {r["id"]: r["value"] for r in attach_by_time(left, index, "q", tolerance_seconds=1800).collect()}
    assert got == {1: 1.0, 2: None, 3: None}
    empty = CellIndex.of(right.limit(0), "obs_time", ["value"])
    assert attach_by_time(left, empty, "q").count() == 0
    kept = attach_by_time(left, empty, "q", keep_left_if_empty=True).collect()
    assert len(kept) == 3 and all(r["value"] is None for r in kept)


@pytest.mark.parametrize("obs,expected_time,expected_diff", [
    (["09:56:00", "10:03:00"], "10:03:00", 3),
    (["09:58:00", "10:02:00"], "09:58:00", 2),
    (["09:58:10", "10:01:20"], "10:01:20", 1),
    (["01:00:00"], "01:00:00", 540),
])
def test_flight_at_ten(spark, obs, expected_time, expected_diff):
    day = "2024-01-01 "
    right = spark.createDataFrame([(dt.datetime.fromisoformat(day + t),) for t in obs],
                                  "obs_time timestamp_ntz").withColumn("value", F.lit(1.0))
    left = spark.createDataFrame([(1, dt.datetime.fromisoformat(day + "10:00:00"))], "id int, q timestamp_ntz")
    row = attach_by_time(left, CellIndex.of(right, "obs_time", ["value"]), "q").first()
    assert row["weather_timestamp"] == dt.datetime.fromisoformat(day + expected_time)
    assert row["diff"] == expected_diff


def test_plan_has_no_cross_product(spark):
    right = spark.createDataFrame([(_ts(i * 300), float(i)) for i in range(50)],
                                  "obs_time timestamp_ntz, value double")
    left = spark.createDataFrame([(i, _ts(i * 77)) for i in range(100)], "id int, q timestamp_ntz")
    out = attach_by_time(left, CellIndex.of(right, "obs_time", ["value"]), "q")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_sequence_scan_with_balanced_buckets_on_a_hot_time(spark):
    from aerowx.operators.sequence import balanced_bucket, label_runs, with_neighbors

    # Invented series: a third of the rows share one time value.
    rows = [(i, 1000 if i % 3 == 0 else i, i % 7 < 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, t long, flag boolean").repartition(5)
    bucket = balanced_bucket(df, ["t", "id"], buckets=16, sample_rows=1000)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert max(sizes) < len(rows) / 4
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    prev = {r[0]: None for r in ordered}
    for a, b in zip(ordered, ordered[1:]):
        prev[b[0]] = a[0]
    got = {r["id"]: r["prev_id"] for r in with_neighbors(df, [], ["t", "id"], bucket, ["id"]).collect()}
    assert got == prev
    runs = label_runs(df, [], ["t", "id"], bucket, ["flag"], "run").collect()
    starts = {}
    current = None
    for i, r in enumerate(ordered):
        if i == 0 or r[2] != ordered[i - 1][2]:
            current = (r[1], r[0])
        starts[r[0]] = current
    assert {r["id"]: (r["run"]["t"], r["run"]["id"]) for r in runs} == starts


def test_broadcast_only_below_the_size_limit(spark):
    rng = random.Random(11)
    obs = _series(rng, 300)
    queries = _queries(rng, obs, 400)
    right = spark.createDataFrame([(_ts(t), float(i)) for i, t in enumerate(obs)],
                                  "obs_time timestamp_ntz, value double")
    left = spark.createDataFrame([(i, _ts(q)) for i, q in enumerate(queries)], "id int, q timestamp_ntz")
    index = CellIndex.of(right, "obs_time", ["value"])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = attach_by_time(left, index, "q")
        large = attach_by_time(left, index, "q", broadcast_bytes=1)
        small_plan = small._jdf.queryExecution().executedPlan().toString()
        large_plan = large._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in small_plan
        assert "BroadcastHashJoin" not in large_plan
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
