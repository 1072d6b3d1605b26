"""Jobs over raw realtime payloads: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import forecast as FC
from farebox.plans.static_jobs import StaticLoad
from farebox.session import new_run_dir
from farebox.sources import realtime_feed as RF
from farebox.sources.archive import open_archive, read_table
from farebox.sources.sinks import stored


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.decode_payloads(open_archive(spark, data_dir).rt_payloads)


def rt_snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.decode_summary(decoded_payloads(spark, data_dir))


def rt_payload_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return RF.payload_entities(decoded_payloads(spark, data_dir))


def arrival_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each arrival of the latest day in the raw history from how late trips ran on the days before.

    The calls found in the history are stored in ``out_dir``, as every step of the forecast reads them.
    """
    history = read_table(spark, data_dir, "rt_history")
    calls = FC.made_calls(history, RF.decode_payloads(history), StaticLoad.of(spark, data_dir).table("stop_times"))
    return FC.arrival_forecast(stored(calls, out_dir or new_run_dir(spark, "made_calls")))
