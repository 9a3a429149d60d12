"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.12g}")
    if isinstance(v, date) and not isinstance(v, datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert(timezone.utc).tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timedelta):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(None if (not isinstance(x, (bytes, str)) and pd.isna(x)) else x)
                  if not isinstance(x, (list, tuple)) else x for x in rec)] += 1
    return out


def kind_of_time(column) -> str | None:
    """Whether a column of DuckDB's result holds instants or wall-clock times; None for other columns."""
    if isinstance(column.dtype, pd.DatetimeTZDtype):
        return "timestamp"
    return "timestamp_ntz" if pd.api.types.is_datetime64_dtype(column.dtype) else None


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    types = dict(spark_df.dtypes)
    for name in columns or expected.columns:
        if types[name].startswith("timestamp") and len(expected):
            assert types[name] == kind_of_time(expected[name]), f"{name} is {types[name]}"
    got = spark_df.toPandas()
    columns = columns or list(expected.columns)
    assert list(got.columns)[: len(columns)] == columns or set(columns) <= set(got.columns)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
