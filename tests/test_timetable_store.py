from pyspark.sql import functions as F

from farebox.operators import static as ST
from farebox.plans.static_jobs import StaticLoad
from farebox.plans.timetable_store import TimetableStore
from farebox.sources.archive import open_archive


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archives_loaded_one_after_another_give_the_tables_of_a_full_load(spark, tiny, scratch):
    a, full = open_archive(spark, tiny), StaticLoad.of(spark, tiny)
    rows = a.gtfs_feed_rows
    order = [r.archive for r in rows.groupBy("archive").agg(F.min("fetched_at").alias("t")).orderBy("t", "archive").collect()]
    store = TimetableStore(spark, scratch, buckets=4)
    store.load(rows.where(F.col("archive") != order[-1]), a.feed_sources)
    before = store.tables.state(store.tables.updates()[-1])

    # The rows of loaded archives can't be read any more; only their number is.
    sealed = rows.withColumn("fields", F.when(F.col("archive") == order[-1], F.col("fields")).otherwise(
        F.raise_error(F.lit("read again")).cast("map<string,string>")))
    report = store.load(sealed, a.feed_sources)
    assert _rows(report) == _rows(full.load_report().select(report.columns))
    for spec in ST.TABLES:
        assert _rows(store.table(spec.name)) == _rows(full.table(spec.name)), spec.name

    after = store.tables.state(store.tables.updates()[-1])
    new_agencies = {r.agency_id for r in rows.where(F.col("archive") == order[-1]).join(a.feed_sources, F.col("feed_id") == F.col("source_id")).select("agency_id").distinct().collect()}
    assert sum(before.folders["agency"].get(b) != f for b, f in after.folders["agency"].items()) <= len(new_agencies) + 1
    assert len(store.tables.updates()) == 2 and _rows(store.load(sealed, a.feed_sources)) == _rows(report) and len(store.tables.updates()) == 2


def test_an_archive_that_lands_late_is_loaded_in_its_place(spark, scratch):
    """A made-up feed: the second archive names a route whose agency only the late first archive has."""
    ddl = "feed_id long, archive string, fetched_at timestamp, member string, member_pos int, row_pos long, fields map<string,string>"
    first = [(1, "a1", "agency.txt", {"agency_id": "A", "agency_name": "n", "agency_url": "u", "agency_timezone": "UTC"}), (1, "a1", "routes.txt", {"route_id": "R", "agency_id": "A", "route_type": "3", "route_long_name": "old"})]
    second = [(2, "a2", "routes.txt", {"route_id": "R", "agency_id": "A", "route_type": "3", "route_long_name": "new"})]

    def rows(parts):
        return spark.createDataFrame([(1, archive, None, member, 0, 1, fields) for _, archive, member, fields in parts], ddl).withColumn(
            "fetched_at", F.when(F.col("archive") == "a1", F.timestamp_seconds(F.lit(100))).otherwise(F.timestamp_seconds(F.lit(200))))

    sources = spark.createDataFrame([(1, "A")], "source_id long, agency_id string")
    store = TimetableStore(spark, scratch, buckets=2)
    store.load(rows(second), sources)
    assert store.table("routes").count() == 0
    assert store.load(rows(first + second), sources).where("rows_rejected > 0").count() == 0
    assert [r.route_long_name for r in store.table("routes").collect()] == ["new"]
