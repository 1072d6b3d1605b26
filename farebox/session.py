"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes (small dimensions become broadcasts, skewed partitions are split), and
# timestamps are interpreted in UTC unless a job passes its own time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "farebox", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist intermediate tables or streaming state write below it.
    Without that setting the session's warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # The warehouse folder is the cluster's shared table storage.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_farebox_state"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a continuous job over ``data_dir`` keeps its progress and tables.

    Below the folder named by ``spark.farebox.streamDir`` the place is always the
    same, so a later call goes on where the last one stopped. Without that setting
    every call starts anew in a fresh folder.
    """
    root = spark.conf.get("spark.farebox.streamDir", None)
    if not root:
        return new_run_dir(spark, job)
    return f"{root.rstrip('/')}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


@contextmanager
def joins_as_dealt(spark: SparkSession) -> Iterator[None]:
    """Lets joins that run within take both sides as they lie if these are dealt alike by some of the join's keys.

    Spark deals both sides anew by all keys otherwise. Results are the same either way.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
