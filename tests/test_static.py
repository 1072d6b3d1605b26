from datetime import datetime, timezone
from pyspark.sql import functions as F

from farebox.operators import static as ST
from farebox.plans.static_jobs import StaticLoad

ROWS_DDL = ("feed_id bigint, archive string, fetched_at timestamp, member string, member_pos int, "
            "row_pos bigint, fields map<string,string>")


def _archive_rows(archive, fetched, members):
    out = []
    for pos, (member, rows) in enumerate(members):
        for i, fields in enumerate(rows, start=1):
            out.append((1, archive, fetched, member, pos, i, fields))
    return out


def _load(spark):
    t1 = datetime(2024, 2, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 2, 8, tzinfo=timezone.utc)
    agency = [{"﻿agency_id": "A", "agency_name": "Agency", "agency_url": "https://a.test/",
               "agency_timezone": "UTC"}]
    first = _archive_rows("feed/1.zip", t1, [
        ("agency.txt", agency),
        ("old/stops.txt", [{"stop_id": "IGNORED", "stop_name": "x", "stop_lat": "1", "stop_lon": "1"}]),
        ("stops.txt", [
            {"stop_id": "S1", "stop_name": "One", "stop_lat": " 40.12345675 ", "stop_lon": "-73.5"},
            {"stop_id": "S2", "stop_name": "", "stop_lat": "40", "stop_lon": "-73"},
            {"stop_id": "s1", "stop_name": "Lower", "stop_lat": "91.25", "stop_lon": "-73.1"},
            {"stop_id": "S3", "stop_name": "Three", "stop_lat": "1", "stop_lon": "1", "stop_timezone": "UTC"},
            {"stop_id": "S5", "stop_name": "Five", "stop_lat": "1", "stop_lon": "abc"},
        ]),
        ("routes.txt", [{"route_id": "R1", "agency_id": "A", "route_type": "3"},
                        {"route_id": "R2", "route_type": "700"}]),
        ("trips.txt", [{"route_id": "R1", "service_id": "WKD", "trip_id": "T1", "direction_id": "0"},
                       {"route_id": "R9", "service_id": "WKD", "trip_id": "T9"}]),
        ("stop_times.txt", [
            {"trip_id": "T1", "arrival_time": "25:10:00", "departure_time": "25:10:00", "stop_id": "S1",
             "stop_sequence": "1"},
            {"trip_id": "T1", "arrival_time": " 08:10:00 ", "stop_id": "S1", "stop_sequence": "2"},
            {"trip_id": "T9", "stop_id": "S1", "stop_sequence": "1"},
            {"trip_id": "T1", "stop_id": "S404", "stop_sequence": "3"},
        ]),
        ("feed_info.txt", [{"feed_version": "1"}]),
    ])
    second = _archive_rows("feed/2.zip", t2, [
        ("agency.txt", agency),
        ("stops.txt", [{"stop_id": "S1", "stop_name": "One renamed", "stop_lat": "40", "stop_lon": "-73"}]),
    ])
    rows = spark.createDataFrame(first + second, ROWS_DDL)
    sources = spark.createDataFrame([(1, "auth", "static", "A", "https://a.test/f.zip", "f.zip", None)],
                                    "source_id bigint, authority string, kind string, agency_id string, url string, "
                                    "file string, endpoints array<struct<endpoint:string,format:string,entity:string>>")
    return StaticLoad.from_frames(rows, sources)


def test_members_bom_and_copies(spark):
    load = _load(spark)
    members = {(r.archive, r.base_name): r for r in ST.archive_members(load.rows).collect()}
    assert members[("feed/1.zip", "stops.txt")].member == "stops.txt"
    assert members[("feed/1.zip", "stops.txt")].copies == 2
    assert members[("feed/1.zip", "feed_info.txt")].known is False
    cells = ST.csv_cells(load.chosen).filter("table_name = 'agency'").select("column_name").distinct().collect()
    assert "agency_id" in {r.column_name for r in cells}


def test_validation_reasons_and_foreign_keys(spark):
    load = _load(spark)
    checked = {name: {r.row_pos: r for r in t.checked.filter("archive = 'feed/1.zip'").collect()}
               for name, t in load.validated.items()}
    stops = checked["stops"]
    assert stops[2].reasons == ["null:stop_name"]
    assert stops[3].reasons == [] and stops[4].reasons == [] and stops[4].missing == []
    assert stops[5].reasons == ["type:stop_lon"]
    routes = checked["routes"]
    assert routes[2].reasons == ["null:agency_id"]
    trips = checked["trips"]
    assert trips[2].missing == ["routes"]
    st = checked["stop_times"]
    assert st[2].reasons == ["length:arrival_time"]
    assert st[3].missing == ["trips"] and st[4].missing == ["stops"]


def test_replace_by_key_keeps_missing_and_takes_latest(spark):
    load = _load(spark)
    stops = {r.stop_id: r for r in load.table("stops", provenance=True).collect()}
    assert stops["S1"].stop_name == "One renamed" and stops["S1"].archive == "feed/2.zip"
    assert "S3" in stops and "s1" in stops and "IGNORED" not in stops and "S5" not in stops
    assert str(stops["s1"].stop_lat) == "91.2500000"
    first = load.table("stop_times").collect()
    assert [(r.trip_id, r.stop_sequence, r.arrival_time) for r in first] == [("T1", 1, "25:10:00")]
    report = {(r.archive, r.table_name): (r.rows_read, r.rows_rejected) for r in load.load_report().collect()}
    assert report[("feed/1.zip", "stops")] == (5, 2)
    assert report[("feed/1.zip", "stop_times")] == (4, 3)
    assert ("feed/1.zip", "feed_info") not in report
    audit = {r.file: r for r in load.fetch_audit().collect()}
    assert audit["feed/1.zip"].status == 0 and audit["feed/2.zip"].status == 1
    assert audit["feed/2.zip"].row_counts == {"agency.txt": 1, "stops.txt": 1}


def test_decimal_parse_rounds_half_up(spark):
    load = _load(spark)
    s1 = [r for r in load.table("stops").collect() if r.stop_id == "S3"][0]
    assert str(s1.stop_lat) == "1.0000000"
    first = load.validated["stops"].valid.filter("stop_id = 'S1' AND archive = 'feed/1.zip'")
    typed = ST.typed(first, ST.STOPS).first()
    assert str(typed.stop_lat) == "40.1234568"


def test_small_tables_are_read_together(spark):
    """Which copies are read, the small tables together, and the two large ones: four passes over the archives."""
    rows = spark.createDataFrame(_archive_rows("feed/1.zip", datetime(2024, 2, 1, tzinfo=timezone.utc), [
        (spec.member, [{c: "1" for c in spec.column_names}] * 3) for spec in ST.TABLES]), ROWS_DDL)
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            passed.add(b.num_rows)
            yield b

    load = StaticLoad.from_frames(rows.mapInArrow(count, rows.schema), spark.createDataFrame([(1, "A")], "source_id bigint, agency_id string"))
    for spec in ST.TABLES:
        assert load.conformed(spec.name).count() == 3
    load.release()
    assert passed.value == 4 * 3 * len(ST.TABLES)
