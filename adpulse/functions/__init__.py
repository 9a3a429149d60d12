"""Column expressions shared by batch and streaming jobs."""

from adpulse.functions.columns import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    PERIOD_MS,
    conform,
    epoch_ms_to_ntz,
    event_time,
    floor_ms,
    guarded_ratio,
    has_time,
    uniform,
    utc_day,
    window_end,
    window_start,
)

__all__ = [
    "DAY_MS", "HOUR_MS", "MINUTE_MS", "PERIOD_MS", "conform", "epoch_ms_to_ntz", "event_time", "floor_ms",
    "guarded_ratio", "has_time", "uniform", "utc_day", "window_end", "window_start",
]
