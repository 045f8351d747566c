"""Windows that are unusual for their time of day.

A region's counts are split into a trend, a daily season and a rest by STL, the
seasonal-trend decomposition by local regressions of Cleveland and others (1990).
A window is anomalous when its rest leaves a band around zero. A band over the
whole history would have to be as wide as the daily cycle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.columns import micros_to_ntz, ntz_to_micros

#: Standard deviations and slack of the band, as for the band over all history.
Z, SLACK = 1.9599639845400536, 1e-9


@cache
def _local_lines(n: int, span: int, outside: int = 0) -> np.ndarray:
    """The matrix that fits a line around every one of n points, near ones weighing more.

    ``outside`` adds as many places before the first point and after the last.
    """
    points, out = np.arange(n), np.zeros((n + 2 * outside, n))
    for row, at in enumerate(range(-outside, n + outside)):
        first = min(max(at - span // 2, 0), max(n - span, 0))
        near = points[first : first + span]
        reach = max(at - near[0], near[-1] - at) + max(span - n, 0) // 2
        apart = np.abs(near - at)
        weight = np.where(apart <= 0.001 * reach, 1.0, np.where(apart <= 0.999 * reach, (1 - (apart / max(reach, 1)) ** 3) ** 3, 0.0))
        weight /= weight.sum()
        middle = weight @ near
        spread = weight @ (near - middle) ** 2
        if spread**0.5 > 0.001 * (n - 1):
            weight = weight * (1 + (at - middle) * (near - middle) / spread)
        out[row, near] = weight
    return out


def _means(x: np.ndarray, length: int) -> np.ndarray:
    sums = np.cumsum(np.concatenate([[0.0], x]))
    return (sums[length:] - sums[:-length]) / length


def trend_and_season(values: np.ndarray, period: int, seasonal: int = 7, trend: int = 551, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a series of whole periods; ``seasonal`` and ``trend`` are odd spans."""
    n, level = len(values), np.zeros(len(values))
    for _ in range(passes):
        cycles = _local_lines(n // period, seasonal, 1) @ (values - level).reshape(-1, period)
        low = _means(_means(_means(cycles.ravel(), period), period), 3)
        season = cycles[1:-1].ravel() - _local_lines(n, period + 1 - period % 2) @ low
        level = _local_lines(n, trend) @ (values - season)
    return level, season


def _scored(first_us: int, size_us: int, windows: int, period: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def score(own: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(windows)
        np.add.at(counts, ((own["us"] - first_us) // size_us).to_numpy(), own["total_events"].to_numpy())
        expected = np.add(*trend_and_season(counts, period))
        rest = counts - expected
        return pd.DataFrame({"region": own["region"].iloc[0], "us": first_us + size_us * np.arange(windows), "total_events": counts.astype(np.int64),
                             "expected": expected, "is_anomaly": np.abs(rest) > Z * rest.std(ddof=1) + SLACK})

    return score


def seasonal_anomalies(windows: DataFrame, first: datetime, days: int, minutes: int = 5) -> DataFrame:
    """Score every window of ``days`` whole days from ``first``, empty ones included.

    ``windows`` holds ``region, window_start, total_events``. Regions are scored
    apart, each from one row per window, never from single events.
    """
    size_us, per_day = minutes * 60_000_000, 24 * 60 // minutes
    first_us = int(np.datetime64(first, "us").astype(np.int64))
    us = ntz_to_micros(F.col("window_start"))
    given = windows.select("region", us.alias("us"), "total_events").where(us.between(first_us, first_us + size_us * per_day * days - 1))
    scored = given.groupBy("region").applyInPandas(_scored(first_us, size_us, per_day * days, per_day), "region string, us long, total_events long, expected double, is_anomaly boolean")
    return scored.select("region", micros_to_ntz(F.col("us")).alias("window_start"), "total_events", "expected", "is_anomaly")
