"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB view of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from telcolake.session import local_session

TABLES = [
    "call_records", "sms_records", "data_sessions", "payment_events", "recharge_events", "roaming_events",
    "crm_events", "network_events", "support_events", "user_snapshots", "security_events", "agent_snapshots", "cell_sites", "devices", "documents",
    "embeddings", "benchmark", "labels",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=4, app="telcolake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="telcolake-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf001, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


def norm(v):
    """A comparable form of one value: floats rounded, dates as text, nested values as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, spark_df.columns)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
