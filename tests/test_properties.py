"""Property tests: slot expansion and latest-version selection against brute force
on random made-up inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.functions import covered_slots
from slotwise.operators import forecast as fc

T0 = dt.datetime(2024, 3, 31, 0, 0)
SLOT = dt.timedelta(minutes=15)


def brute_slots(start, end):
    if end is None:
        floor = start - dt.timedelta(minutes=start.minute % 15, seconds=start.second, microseconds=start.microsecond)
        return [floor]
    first = start + (-(start - T0) % SLOT)
    out, s = [], first
    while s < end:
        out.append(s)
        s += SLOT
    return out


times = st.integers(min_value=0, max_value=6 * 60).map(lambda m: T0 + dt.timedelta(minutes=m))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(times, st.one_of(st.none(), times)), min_size=1, max_size=12))
def test_covered_slots_match_brute_force(spark, intervals):
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(intervals)],
                               "id int, s timestamp, e timestamp")
    got = {r.id: list(r.slots) for r in df.select("id", covered_slots("s", "e").alias("slots")).collect()}
    for i, (s, e) in enumerate(intervals):
        assert got[i] == brute_slots(s, e)


points = st.lists(st.tuples(st.sampled_from(["WND-1", "SOL-2"]), st.integers(0, 8), st.integers(0, 8),
                            st.integers(0, 3), st.floats(0, 1000, allow_nan=False)),
                  min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(points, st.one_of(st.none(), st.integers(0, 8)))
def test_latest_forecast_matches_brute_force(spark, rows, as_of):
    data = [(a, T0 + slot * SLOT, T0 + version * SLOT, T0 + dt.timedelta(seconds=fetch), kw)
            for a, slot, version, fetch, kw in rows]
    df = spark.createDataFrame(data, "asset_id string, delivery_start timestamp, version timestamp, "
                                     "fetched_at timestamp, forecast_kw double") \
        .withColumn("delivery_end", F.col("delivery_start") + F.expr("INTERVAL 15 MINUTES"))
    cutoff = None if as_of is None else T0 + as_of * SLOT
    got = {(r.asset_id, r.delivery_start): (r.version, r.forecast_kw)
           for r in fc.latest_forecast(df, cutoff).collect()}
    best = {}
    for a, s, v, f, kw in data:
        if v > s or (cutoff is not None and v > cutoff):
            continue
        key = (a, s)
        if key not in best or (v, f, kw) > best[key]:
            best[key] = (v, f, kw)
    assert got == {k: (v[0], v[2]) for k, v in best.items()}
