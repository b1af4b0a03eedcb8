"""Bucketed sequence operators against a brute-force version on random timelines."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators.sequence import neighbour_times, sessions

BASE = datetime(2024, 3, 10, 1, 30, 0)  # timelines cross the 02:00 daylight-saving gap in New York
GAP = 600

# offsets in seconds; multiples of the 60 s bucket and of the gap are likely, so edges get hit
offsets = st.one_of(st.integers(0, 4000), st.sampled_from([0, 59, 60, 61, 600, 601, 1200, 3599, 3600, 3601]))
points = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), offsets), min_size=1, max_size=40)


def brute_force(rows):
    by_key = {}
    for k, s in rows:
        by_key.setdefault(k, set()).add(s)
    out = {}
    for k, secs in by_key.items():
        ordered = sorted(secs)
        start = None
        for i, s in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            if prev is None or s - prev > GAP:
                start = s
            out[(k, s)] = (nxt, prev, start)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points)
def test_neighbours_and_sessions_match_brute_force(spark, rows):
    df = spark.createDataFrame([(k, BASE + timedelta(seconds=s)) for k, s in rows], "k string, ts timestamp_ntz")
    got_n = {(r.k, int((r.ts - BASE).total_seconds())): r for r in
             neighbour_times(df, ["k"], "ts", bucket_seconds=60).collect()}
    got_s = {(r.k, int((r.ts - BASE).total_seconds())): r.start for r in
             sessions(df, ["k"], "ts", GAP, name="start", bucket_seconds=60).collect()}
    want = brute_force(rows)
    assert set(got_n) == set(want) == set(got_s)

    def secs(t):
        return None if t is None else int((t - BASE).total_seconds())

    for key, (nxt, prev, start) in want.items():
        assert secs(got_n[key].next_ts) == nxt
        assert secs(got_n[key].prev_ts) == prev
        assert secs(got_s[key]) == start
