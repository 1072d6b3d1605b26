"""Analytics and lookup jobs over a landed archive: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import alert_impact as AI
from farebox.operators import analytics as A
from farebox.operators import journeys as J
from farebox.operators import lookups as LK
from farebox.operators import off_route as O
from farebox.operators import operated as OP
from farebox.operators import punctuality as PU
from farebox.operators import realtime as R
from farebox.operators import state as S
from farebox.operators import timetable_audit as TA
from farebox.operators import timetable_changes as TC
from farebox.plans.static_jobs import StaticLoad
from farebox.session import new_run_dir
from farebox.sources.archive import open_archive


def _log(spark: SparkSession, data_dir: str, distinct: bool = True, kind: str | None = None) -> DataFrame:
    a = open_archive(spark, data_dir)
    return R.entity_log(a.rt_snapshots, a.rt_entities, distinct=distinct, kind=kind)


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_observations(_log(spark, data_dir, kind="trip_update"), StaticLoad.of(spark, data_dir).table("trips"))


def delay_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_by_route_hour(_observations(spark, data_dir))


def on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.on_time_share(_observations(spark, data_dir))


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.delay_percentiles(_observations(spark, data_dir))


def distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distinct_vehicles_approx(_log(spark, data_dir, distinct=False))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.headway_regularity(_log(spark, data_dir, distinct=False))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.feed_health(open_archive(spark, data_dir).rt_snapshots)


def occupancy_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.occupancy_by_route(_log(spark, data_dir, kind="vehicle"))


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vehicle_sessions(_log(spark, data_dir, kind="vehicle"))


def trip_delay_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.trip_delay_trajectory(_log(spark, data_dir, kind="trip_update"))


def entity_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_field_profile(_log(spark, data_dir))


def feed_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    a = open_archive(spark, data_dir)
    return A.feed_fetch_log(a.rt_snapshots, a.rt_entities, a.feed_sources)


def source_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    a = open_archive(spark, data_dir)
    return A.source_tagging(a.rt_snapshots, a.rt_payloads, a.feed_sources)


def authority_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.authority_registry(open_archive(spark, data_dir).feed_sources)


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = S.trip_update_state(_log(spark, data_dir, distinct=False))
    return A.delay_propagation(S.trip_updates_current(trips), S.stop_time_updates_current(trips),
                               StaticLoad.of(spark, data_dir).table("stop_times"))


# --- lookups over current state -------------------------------------------

def alerts_by_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    st = S.alert_state(_log(spark, data_dir, distinct=False))
    return LK.alerts_by_selector(S.alerts_current(st), S.alert_selectors_current(st))


def active_alerts_at(spark: SparkSession, data_dir: str, instant: int = 1709546400) -> DataFrame:
    st = S.alert_state(_log(spark, data_dir, distinct=False))
    return LK.active_alerts_at(S.alerts_current(st), S.alert_periods_current(st), instant)


def alert_language_select(spark: SparkSession, data_dir: str, language: str = "es") -> DataFrame:
    st = S.alert_state(_log(spark, data_dir, distinct=False))
    return LK.alert_language_select(S.alert_translations_current(st), language)


def vehicles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir, distinct=False)
    return LK.vehicles_by_route(S.vehicle_positions_current(S.vehicle_state(log)),
                                S.trip_updates_current(S.trip_update_state(log)))


def stop_updates_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    st = S.trip_update_state(_log(spark, data_dir, distinct=False))
    return LK.stop_updates_by_stop(S.stop_time_updates_current(st))


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    st = S.vehicle_state(_log(spark, data_dir, distinct=False))
    return LK.code_labels(S.vehicle_positions_current(st))


def realtime_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    a = open_archive(spark, data_dir)
    log = R.entity_log(a.rt_snapshots, a.rt_entities, distinct=False)
    trips = S.trip_update_state(log)
    return LK.realtime_by_authority(
        a.feed_sources,
        S.vehicle_positions_current(S.vehicle_state(log)),
        S.trip_updates_current(trips),
        S.stop_time_updates_current(trips),
        S.alerts_current(S.alert_state(log)),
        A.feed_fetch_log(a.rt_snapshots, a.rt_entities, a.feed_sources),
    )


# --- lookups over the loaded timetable -------------------------------------

def stop_time_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.stop_time_seconds(StaticLoad.of(spark, data_dir).table("stop_times"))


def timetable_by_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    return LK.timetable_by_stop(load.table("stop_times"), load.table("trips"))


def trips_by_route_service(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    return LK.trips_by_route_service(load.table("trips"), load.table("stop_times"))


def shape_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.shape_lengths(StaticLoad.of(spark, data_dir).table("shapes"))


def service_days(spark: SparkSession, data_dir: str) -> DataFrame:
    load = StaticLoad.of(spark, data_dir)
    return LK.service_days(load.table("calendar"), load.table("calendar_dates"))


def stop_departures_window(spark: SparkSession, data_dir: str, service_date: date = date(2024, 3, 4),
                           start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    start = start or datetime(service_date.year, service_date.month, service_date.day, 6)
    end = end or datetime(service_date.year, service_date.month, service_date.day, 10)
    load = StaticLoad.of(spark, data_dir)
    services = LK.service_days(load.table("calendar"), load.table("calendar_dates"))
    return LK.stop_departures_window(load.table("stop_times"), load.table("trips"), load.table("routes"),
                                     services, service_date, start, end)


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scheduled trips per route and service date that received realtime trip updates."""
    load = StaticLoad.of(spark, data_dir)
    services = LK.service_days(load.table("calendar"), load.table("calendar_dates"))
    return A.schedule_coverage(_log(spark, data_dir, kind="trip_update"), load.table("trips"), services,
                               spark.conf.get("spark.sql.session.timeZone"))


# --- observed service against the timetable ---------------------------------

SERVICE_DATE = date(2024, 3, 4)


def _payloads(spark: SparkSession, data_dir: str, payload: str) -> DataFrame:
    """The log of entities that carry ``payload``, whatever else they carry."""
    a = open_archive(spark, data_dir)
    return R.entity_log(a.rt_snapshots, a.rt_entities.filter(F.col(payload).isNotNull()).select(*R.ENTITY_KEY, payload))


def _running_trips(load: StaticLoad, service_date: date) -> DataFrame:
    services = LK.service_days(load.table("calendar"), load.table("calendar_dates"))
    return load.table("trips").join(services.filter(F.col("service_date") == service_date), "service_id", "left_semi")


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far arrival predictions were off, by authority and by how long before the arrival they were made."""
    predictions = PU.predicted_arrivals(_payloads(spark, data_dir, "trip_update"), StaticLoad.of(spark, data_dir).table("stop_times"))
    return PU.eta_accuracy(PU.observed_arrivals(_payloads(spark, data_dir, "vehicle")), predictions)


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against scheduled running times between successive stops, to find where the timetable is too tight."""
    load = StaticLoad.of(spark, data_dir)
    return PU.segment_run_times(PU.observed_arrivals(_payloads(spark, data_dir, "vehicle")), load.table("stop_times"), load.table("trips"))


def vehicle_off_route(spark: SparkSession, data_dir: str, limit_m: float = 100.0) -> DataFrame:
    """Trips with their position reports over ``limit_m`` metres away from the planned path."""
    load = StaticLoad.of(spark, data_dir)
    return O.vehicle_off_route(_payloads(spark, data_dir, "vehicle"), load.table("trips"), load.table("shapes"), limit_m)


def alert_impact(spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE) -> DataFrame:
    """Scheduled stop calls, trips and stops that each current alert touches on a service day."""
    load = StaticLoad.of(spark, data_dir)
    st = S.alert_state(_log(spark, data_dir, distinct=False))
    return AI.alert_impact(S.alerts_current(st), S.alert_selectors_current(st), load.sources, _running_trips(load, service_date),
                           load.table("routes"), load.table("stop_times"))


def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each new timetable archive adds, removes or changes against the one before it."""
    return TC.timetable_changes(open_archive(spark, data_dir).gtfs_feed_rows)


def earliest_arrivals(spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE, start_seconds: int = 8 * 3600) -> DataFrame:
    """How early every stop can be reached from each agency's busiest stop, leaving at ``start_seconds``."""
    load = StaticLoad.of(spark, data_dir)
    return J.earliest_arrivals(_running_trips(load, service_date), load.table("stop_times"), start_seconds,
                               new_run_dir(spark, "earliest_arrivals"))


def operated_service(spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE) -> DataFrame:
    """For every scheduled call of a service day, whether and when a vehicle arrived, or whether it was canceled or skipped."""
    load = StaticLoad.of(spark, data_dir)
    state = S.trip_update_state(_log(spark, data_dir, distinct=False, kind="trip_update"))
    return OP.operated_service(load.table("stop_times"), _running_trips(load, service_date), load.sources,
                               PU.observed_arrivals(_payloads(spark, data_dir, "vehicle")), S.trip_updates_current(state),
                               S.stop_time_updates_current(state), f"{service_date:%Y%m%d}")


def missed_connections(spark: SparkSession, data_dir: str, service_date: date = SERVICE_DATE) -> DataFrame:
    """Changes between routes that passengers miss because the first vehicle arrives after the second has left."""
    load = StaticLoad.of(spark, data_dir)
    return OP.missed_connections(load.table("stop_times"), _running_trips(load, service_date),
                                 PU.observed_arrivals(_payloads(spark, data_dir, "vehicle")), f"{service_date:%Y%m%d}")


def timetable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the loaded timetable that can't run as written."""
    load = StaticLoad.of(spark, data_dir)
    return TA.timetable_audit(load.table("trips"), load.table("stop_times"), load.table("stops"), load.table("shapes"),
                              LK.service_days(load.table("calendar"), load.table("calendar_dates")))
