"""Shared fixtures: one local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from squall.session import build_session

TABLE_NAMES = [
    "event_catalog", "storm_reports", "payload_files", "raster_frames", "flash_points",
    "model_forecasts", "critic_logits", "feature_maps", "latent_codes", "afc_trials",
    "jnd_pairs", "sensor_channels",
]


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``odd``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "squall-tests", 8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="squall-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df_rows, columns, digits=6):
    out = []
    for r in df_rows:
        d = r if isinstance(r, dict) else r.asDict(recursive=True)
        out.append(tuple(_norm(d[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sql: str, root: str, digits: int = 6, columns=None):
    """The Spark result and the DuckDB result hold the same bag of rows."""
    cols = columns or spark_df.columns
    con = duck(root)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    got = rows_of(spark_df.select(*cols).collect(), cols, digits)
    expected = rows_of([dict(zip(duck_cols, r)) for r in rel.fetchall()], cols, digits)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert got == expected
