"""Shared fixtures: one Spark session, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

from tierkit.session import build_session, ensure_checkpoint_dir

TABLES = ("unit_classes", "class_stats", "class_promotions", "weapon_types", "class_weapons",
          "roster", "reclasses", "character_stats", "starting_stats", "poll_votes",
          "poll_flags", "poll_ballots")


# Collected timestamps are rendered in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of the test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        # The odd-row tables sit beside the scale folders.
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session(shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalise(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> list:
    return normalise(duck(folder).execute(sql).fetchall())


def _normalised_select(schema, source: str) -> str:
    from pyspark.sql import types as T
    exprs = []
    for f in schema.fields:
        c = f'"{f.name}"'
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            exprs.append(f"round(CAST({c} AS DOUBLE), 6) AS {c}")
        elif isinstance(f.dataType, T.TimestampType):
            exprs.append(f"CAST({c} AS TIMESTAMPTZ) AS {c}")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs)} FROM {source}"


def assert_same(df, folder: str, sql: str):
    """The Spark result equals the reference SQL's rows as a multiset.

    The Spark rows are written to Parquet and both sides are compared inside
    DuckDB, doubles rounded to six places.
    """
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/result"
    df.write.parquet(out)
    con = duck(folder)
    got = _normalised_select(df.schema, f"read_parquet('{out}/*.parquet')")
    want = _normalised_select(df.schema, f"({sql}) AS oracle")
    n_got = con.execute(f"SELECT count(*) FROM ({got})").fetchone()[0]
    n_want = con.execute(f"SELECT count(*) FROM ({want})").fetchone()[0]
    extra = con.execute(f"SELECT * FROM (({got}) EXCEPT ALL ({want})) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM (({want}) EXCEPT ALL ({got})) LIMIT 5").fetchall()
    assert n_got == n_want and not extra and not missing, (n_got, n_want, extra, missing)
