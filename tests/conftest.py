"""Shared fixtures: a local Spark session, the test table folders and DuckDB helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from pulsewire.config import prepare_session

TABLES = ("reaction_msgs", "log_msgs", "heartbeat_msgs", "node_registry", "client_sessions", "emoji_catalog", "relay_msgs")


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.01, odd, ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pulsewire-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pulsewire-test-"))
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    yield session


def run_duckdb(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return f"{v.isoformat()}T00:00:00"
    if isinstance(v, dict):
        return str(tuple(_norm_value(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return str(tuple(_norm_value(x) for x in v))
    if isinstance(v, tuple):
        return str(tuple(_norm_value(x) for x in v))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalize(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of comparable values (UTC ISO times, rounded floats)."""
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(x, (dict, tuple, list)) and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalize(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns))


T0 = 1704067200  # 2024-01-01 00:00:00 UTC; golden cases count seconds from here.


def ts(seconds: float) -> dt.datetime:
    """Naive UTC datetime ``seconds`` after ``T0``."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, **tables) -> str:
    """Write small made-up tables (lists of tuples) under ``folder`` with the service's schemas."""
    from pulsewire.sources.tables import SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def reaction_rows(items) -> list[tuple]:
    """Reaction records from ``(emoji, seconds)`` pairs; ``None`` leaves a field out."""
    import json

    rows = []
    for i, (emoji, sec) in enumerate(items, start=1):
        body = {"user_id": f"user_{i % 3}"}
        body["emoji_type"] = emoji
        if sec is not None:
            body["timestamp"] = T0 + sec
        rows.append((i, i % 4, json.dumps(body, ensure_ascii=False), ts(sec if sec is not None else 0)))
    return rows


def forget_last_commit(checkpoint):
    """Leave ``checkpoint`` as a stop between writing a micro-batch and committing it does."""
    commits = sorted((c for c in os.listdir(f"{checkpoint}/commits") if c.isdigit()), key=int)
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
