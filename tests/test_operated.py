"""Calls, connections and trips of a small made-up service day, worked out by hand."""

from datetime import date

from farebox.operators import forecast as FC
from farebox.operators import realtime as R
from farebox.operators import state as S
from farebox.operators import timetable_audit as TA
from farebox.plans import payload_jobs

CALLS_DDL = "trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string, pickup_type int, drop_off_type int"
TRIPS_DDL = "trip_id string, route_id string, agency_id string, service_id string, block_id string, shape_id string"
ARRIVALS_DDL = "authority_id long, trip_id string, start_date string, stop_id string, arrived long, last_seen long"
UPDATES_DDL = "authority_id long, entity_id string, trip_id string, start_date string, schedule_relationship int"
STOPS_DDL = "authority_id long, entity_id string, stop_sequence long, stop_id string, schedule_relationship int"
MIDNIGHT = 1705276800  # 2024-01-15 UTC
EIGHT = MIDNIGHT + 8 * 3600


def test_timetable_audit(spark):
    trips = spark.createDataFrame([
        ("good", "R", "A", "W", "b1", "line"), ("alone", "R", "A", "W", None, None), ("empty", "R", "A", "W", None, None), ("idle", "R", "A", "never", "b1", None),
        ("untimed", "R", "A", "W", None, None), ("back", "R", "A", "W", None, None), ("away", "R", "A", "W", None, "line"), ("no shape", "R", "A", "W", None, "gone"),
        ("clash", "R", "A", "W2", "b1", None), ("next", "R", "A", "W", "b1", None), ("elsewhere", "R", "B", "W", "b1", None)], TRIPS_DDL)

    def run(trip_id, times, stop="on"):
        return [(trip_id, i, stop if i == 3 else "on", a, d, None, None) for i, (a, d) in enumerate(times, 1)]

    day = [("08:00:00", "08:01:00"), (None, None), ("08:30:00", "08:30:00")]
    calls = spark.createDataFrame(
        run("good", day) + run("alone", day[:1]) + run("idle", day) + run("untimed", [("08:00:00", None), ("x", None)])
        + run("back", [("08:00:00", "08:05:00"), (None, None), ("08:04:00", "08:03:00"), ("08:06:00", None)]) + run("away", day, "off") + run("no shape", day, "off")
        + run("clash", [("08:29:00", None), ("09:00:00", None)]) + run("next", [("09:00:00", None), ("09:10:00", None)]) + run("elsewhere", day), CALLS_DDL)
    stops = spark.createDataFrame([("on", 0.0005, 0.5), ("off", 0.002, 0.5)], "stop_id string, stop_lat double, stop_lon double")
    shapes = spark.createDataFrame([("A", "line", i, 0.0, float(i)) for i in (0, 1)],
                                   "agency_id string, shape_id string, shape_pt_sequence int, shape_pt_lat double, shape_pt_lon double")
    services = spark.createDataFrame([("W", date(2024, 1, 15)), ("W", date(2024, 1, 16)), ("W2", date(2024, 1, 16))], "service_id string, service_date date")
    out = TA.timetable_audit(trips, calls, stops, shapes, services).collect()
    assert sorted(map(tuple, out), key=str) == sorted([
        ("alone", "few_stops", None), ("empty", "few_stops", None), ("idle", "no_service", None), ("untimed", "untimed_end", 2), ("back", "backwards", 3),
        ("away", "off_shape", 3), ("good", "block_overlap", None), ("clash", "block_overlap", None)], key=str)


def test_forecast_falls_back_from_call_to_trip_to_authority_to_all(spark):
    rows = [(1, "T1", f"2024011{d}", 1, delay) for d, delay in ((1, 10), (2, 20), (3, 90), (4, 21))] + [
        (1, "T1", "20240114", 2, 5), (1, "T2", "20240114", 1, 6), (2, "T3", "20240114", 1, 7), (1, "T4", "20240111", 1, 500), (1, "T4", "20240112", 1, 500)]
    calls = spark.createDataFrame(rows, "authority_id long, trip_id string, start_date string, stop_sequence long, delay long")
    out = {(r.authority_id, r.trip_id, r.stop_sequence): (r.actual_delay, r.predicted_delay) for r in FC.arrival_forecast(calls).collect()}
    assert out == {(1, "T1", 1): (21, 20.0), (1, "T1", 2): (5, 20.0), (1, "T2", 1): (6, 90.0), (2, "T3", 1): (7, 90.0)}
    assert FC.arrival_forecast(calls.where("start_date = '20240114'")).count() == 0 == FC.arrival_forecast(calls.limit(0)).count()


def test_forecast_beats_the_mean_delay(spark, tiny, scratch):
    rows = payload_jobs.arrival_forecast(spark, tiny, out_dir=f"{scratch}/calls").collect()
    calls = spark.read.parquet(f"{scratch}/calls")
    assert len(rows) == calls.where(calls.start_date == rows[0].start_date).count() > 0
    earlier = [r.delay for r in calls.where(calls.start_date < rows[0].start_date).collect()]
    mean = sum(earlier) / len(earlier)
    assert 2 * sum(abs(r.actual_delay - r.predicted_delay) for r in rows) <= sum(abs(r.actual_delay - mean) for r in rows)
