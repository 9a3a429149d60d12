"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import re
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from adpulse.session import get_session  # noqa: E402

TABLES = ["ad_impressions", "ad_clicks", "impression_messages", "click_messages",
          "stored_ctr_by_campaign", "stored_engagement_by_device"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def table_dirs() -> dict[str, str]:
    """Scale folders to test against, plus the small copy with odd rows when present."""
    root = data_root()
    dirs = {"sf0.01": str(root / "sf0.01")}
    odd = root / "odd"
    if not odd.exists():
        odd = root.parent / "odd"
    if (odd / "ad_impressions.parquet").exists():
        dirs["odd"] = str(odd)
    return dirs


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adpulse-test-")
    session = get_session(
        app_name="adpulse-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch,
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(base: str) -> duckdb.DuckDBPyConnection:
        if base not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = Path(base) / f"{t}.parquet"
                if path.exists():
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[base] = con
        return cache[base]

    return connect


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="adpulse-case-")


@pytest.fixture()
def planned_shuffles(spark):
    """The columns by which each shuffle of a plan deals out its rows; a shuffle that is read twice counts once.

    Plans are made as for tables too large to broadcast.
    """
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}

    def shuffles(make) -> list[str]:
        before = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            plan = make()._jdf.queryExecution().executedPlan().toString()
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)
        return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"(?m)^[\W\d]*Exchange hashpartitioning\((.*?), \d+\)", plan)]

    return shuffles
