from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from farebox.functions import presence as P
from farebox.functions import timeparse as T


def test_gtfs_time_seconds(spark):
    df = spark.createDataFrame(
        [("25:15:35",), ("08:05",), ("xx:05:00",), (None,), ("6:05:00",), ("00:00:30",)], "t string")
    got = [r[0] for r in df.select(T.gtfs_time_seconds(F.col("t"))).collect()]
    assert got == [90935, 29105, None, None, 21900, 30]


def test_scheduled_arrival_and_signed_delay(spark):
    df = spark.createDataFrame([("20240115", 30, -60)], "d string, s bigint, delay int")
    row = df.select(
        T.scheduled_arrival(F.col("d"), F.col("s")).alias("sched"),
        T.add_seconds(T.scheduled_arrival(F.col("d"), F.col("s")), F.col("delay")).alias("eta"),
    ).first()
    assert row.sched == datetime(2024, 1, 15, 0, 0, 30)
    assert row.eta == datetime(2024, 1, 14, 23, 59, 30)


def test_epoch_to_local_time_zone(spark):
    df = spark.createDataFrame([(1705323900,)], "t bigint")
    assert df.select(T.epoch_to_local(F.col("t"), "America/New_York")).first()[0] == datetime(2024, 1, 15, 8, 5)
    assert df.select(T.epoch_to_local(F.col("t"))).first()[0] == datetime(2024, 1, 15, 13, 5)


def test_float_coordinates_round_half_up(spark):
    df = spark.createDataFrame([(40.7505,), (0.0,), (None,)], "x float")
    got = [r[0] for r in df.select(P.coordinate(F.col("x"))).collect()]
    assert got == [Decimal("40.7504997"), None, None]


def test_first_translation(spark):
    schema = "t struct<translation:array<struct<text:string,language:string>>>"
    df = spark.createDataFrame([({"translation": [{"text": "", "language": "en"}, {"text": "Hola", "language": "es"}]},),
                                ({"translation": []},), (None,), ({"translation": [{"text": "Hi", "language": None}]},)],
                               schema)
    got = [r[0] for r in df.select(P.first_translation(F.col("t"))).collect()]
    assert got == [None, None, None, "Hi"]
