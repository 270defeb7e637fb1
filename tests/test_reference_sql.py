"""Jobs compared with their reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from aerolake.operators import sql as reference_sql
from aerolake.plans import jobs

TABLES = ["measurements", "feed_payloads", "catalog_responses", "station_list", "wind_sectors",
          "source_config", "excluded_dates", "watermarks", "ingestion_audit", "service_days"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    cols, expected = _duck(root, reference_sql.load(name))
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert Counter(got) == Counter(expected)
