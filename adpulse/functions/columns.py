"""Time, window, ratio and seeded-draw expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
PERIOD_MS = 600_000  # the 10-minute period of campaign click multipliers
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

_EPOCH_NTZ = "1970-01-01 00:00:00"
# Years 1 to 9999: other times have no timestamp and would stop a run, so they count as null.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_time(ms: Column | str) -> Column:
    """Whether epoch milliseconds are known and have a timestamp; as a filter it reaches the Parquet scan."""
    return _col(ms).between(FIRST_MS, LAST_MS)


def _representable(ms: Column | str) -> Column:
    return F.when(has_time(ms), _col(ms))


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant (TIMESTAMP); null and unrepresentable times give null."""
    return F.timestamp_millis(_representable(ms))


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock TIMESTAMP_NTZ.

    Independent of the session time zone, unlike casting an instant.
    """
    return F.timestamp_add("MILLISECOND", _representable(ms), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def floor_ms(ms: Column | str, size_ms: int) -> Column:
    """Start, in epoch milliseconds, of the aligned interval holding ``ms``."""
    ms = _representable(ms)
    return ms - F.pmod(ms, F.lit(size_ms))


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Inclusive start of the tumbling window holding ``ms``, as TIMESTAMP_NTZ."""
    return epoch_ms_to_ntz(floor_ms(ms, size_ms))


def window_end(ms: Column | str, size_ms: int) -> Column:
    """Exclusive end of the tumbling window holding ``ms``, as TIMESTAMP_NTZ."""
    return epoch_ms_to_ntz(floor_ms(ms, size_ms) + F.lit(size_ms))


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return epoch_ms_to_ntz(ms).cast("date")


def trunc_wall_clock(time: Column | str, grain: str) -> Column:
    """Start of the minute or hour of a TIMESTAMP_NTZ, in any session time zone."""
    t = _col(time)
    minute = {"minute": F.minute(t), "hour": F.lit(0)}[grain]
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), minute, F.lit(0))


def guarded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as an unrounded double, 0.0 when the denominator is 0."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A seeded uniform draw in [0, 1) from a hash of the seed, a tag and keys.

    The draw depends only on the values, so it is the same under any
    partitioning or task retry.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def conform(df, schema):
    """Give ``df``'s columns, by position, the names and types of ``schema``.

    A job's select list and a sink's declared columns then line up the way
    an INSERT into the sink table would line them up.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a sink of {len(schema.fields)}")
    named = df.toDF(*[f.name for f in schema.fields])
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
