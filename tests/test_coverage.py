"""Schedule coverage against a plain-Python count over the same inputs."""

import os
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox.operators import analytics as A
from farebox.operators import lookups as LK
from farebox.operators import realtime as R
from farebox.plans.static_jobs import StaticLoad
from farebox.sources.archive import open_archive


def _expected(trips, services, updates):
    observed = set()
    for trip_id, start_date, landed_at in updates:
        if trip_id is None:
            continue
        day = datetime.strptime(start_date, "%Y%m%d").date() if start_date else landed_at.date()
        observed.add((trip_id, day))
    reported = {d for _, d in observed}
    runs = defaultdict(set)
    for service_id, day in services:
        if day in reported:
            runs[service_id].add(day)
    scheduled = {(a, r, t, d) for a, r, s, t in trips for d in runs.get(s, ())}
    out = defaultdict(lambda: [0, 0])
    for a, r, t, d in scheduled:
        out[(a, r, d)][0] += 1
        out[(a, r, d)][1] += (t, d) in observed
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_coverage_matches_plain_count(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    archive, load = open_archive(spark, data), StaticLoad.of(spark, data)
    log = R.entity_log(archive.rt_snapshots, archive.rt_entities)
    trips = load.table("trips")
    services = LK.service_days(load.table("calendar"), load.table("calendar_dates"))
    got = {(r.agency_id, r.route_id, r.service_date): (r.scheduled_trips, r.covered_trips)
           for r in A.schedule_coverage(log, trips, services, "UTC").collect()}
    updates = R.of_kind(log, "trip_update").select(
        F.col("trip_update.trip.trip_id"), F.col("trip_update.trip.start_date"), "landed_at").collect()
    want = _expected([tuple(r) for r in trips.select("agency_id", "route_id", "service_id", "trip_id").collect()],
                     [tuple(r) for r in services.collect()], [tuple(r) for r in updates])
    assert got == want
    assert all(0 <= c <= s for s, c in got.values())
