"""Observed service against the timetable, on rows worked out by hand or compared with plain Python."""

import math
import random
from datetime import datetime
from farebox.operators import journeys as J

CALLS_DDL = "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string, pickup_type int, drop_off_type int"
MIDNIGHT = 1705276800  # 2024-01-15 UTC


def _clock(seconds):
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def test_earliest_arrivals_equal_a_search_over_all_rides(spark, scratch):
    rng = random.Random(5)
    trips, calls = [], []
    for i in range(60):
        trips.append((f"T{i}", "AB"[i % 2]))
        now = 7 * 3600 + rng.randrange(4 * 3600)
        for n in range(rng.randrange(2, 6)):
            now += rng.randrange(-60, 900)
            calls.append((f"T{i}", n, f"S{rng.randrange(25)}", rng.choice([_clock(now)] * 9 + [None]), _clock(now + 30), rng.choice([None, 0, 0, 1]), rng.choice([None, 0, 0, 1])))
    found = J.earliest_arrivals(spark.createDataFrame(trips, "trip_id string, agency_id string"),
                                spark.createDataFrame(calls, CALLS_DDL), 8 * 3600, scratch).collect()

    seconds = lambda t: None if t is None else sum(int(p) * f for p, f in zip(t.split(":"), (3600, 60, 1)))
    expected = set()
    for agency in "AB":
        own = [c for c in calls if (c[0], agency) in trips]
        stops = sorted({c[2] for c in own})
        origin = min(stops, key=lambda s: (-sum(c[2] == s for c in own), s))
        at, before = {origin: 8 * 3600}, None
        while before != at:
            before = dict(at)
            for a in own:
                for b in own:
                    leaves, arrives = seconds(a[4]), seconds(b[3])
                    if (a[0] == b[0] and a[1] < b[1] and a[5] != 1 and b[6] != 1 and a[2] in at and arrives is not None
                            and at[a[2]] <= leaves <= arrives < at.get(b[2], math.inf)):
                        at[b[2]] = arrives
        expected |= {(agency, origin, s, t) for s, t in at.items()}
    assert {tuple(r) for r in found} == expected and len(expected) > 10
