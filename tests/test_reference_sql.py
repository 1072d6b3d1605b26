import datetime as dt
import os

import duckdb
import pytest

from farebox.operators import analytics, realtime, static
from farebox.plans import insight_jobs, realtime_jobs, static_jobs

TABLES = ["feed_sources", "gtfs_feed_rows", "rt_snapshots", "rt_entities", "rt_payloads"]

CASES = [
    (analytics.FEED_FETCH_LOG_SQL, insight_jobs.feed_fetch_log),
    (analytics.FEED_HEALTH_SQL, insight_jobs.feed_health),
    (analytics.AUTHORITY_REGISTRY_SQL, insight_jobs.authority_registry),
    (realtime.ENTITY_DISPATCH_SQL, realtime_jobs.rt_entity_dispatch),
    (static.STATIC_ROW_COUNTS_SQL, static_jobs.static_row_counts),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


@pytest.mark.parametrize("sql,job", CASES, ids=[c[1].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, sql, job):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expect = con.execute(sql).fetchall()
    got = job(spark, path).collect()
    assert _rows(got) == _rows(expect)
