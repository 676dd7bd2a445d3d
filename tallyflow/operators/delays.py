"""How many days recoveries lag behind cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _weekly(days: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Each day's change since seven days earlier, NaN where either day has no value."""
    daily = np.full(size, np.nan)
    daily[days] = values
    return daily - np.concatenate([np.full(min(7, size), np.nan), daily[:-7]])


def best_delay(cases: np.ndarray, recoveries: np.ndarray, longest: int, least_days: int) -> tuple[int, float] | None:
    """The shortest delay whose correlation is the highest, within 1e-9."""
    found = {}
    for delay in range(min(longest + 1, len(cases))):
        earlier, later = cases[:len(cases) - delay], recoveries[delay:]
        both = ~np.isnan(earlier) & ~np.isnan(later)
        a, b = earlier[both], later[both]
        if len(a) >= least_days and np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[delay] = float(a @ b / np.sqrt((a @ a) * (b @ b)))
    if not found:
        return None
    highest = max(found.values())
    return next((d, c) for d, c in found.items() if c >= highest - 1e-9)


def recovery_delays(counts: DataFrame, longest: int = 60, least_days: int = 30) -> DataFrame:
    """Each region's delay at which weekly recoveries follow weekly cases best, and their
    correlation then.

    Delays with fewer than ``least_days`` days to compare, or with a side that never varies,
    are left out; both columns are null where none is left. A region's rows are bounded by
    the calendar.
    """
    def found(rows: pd.DataFrame) -> pd.DataFrame:
        days = (rows["day"] - rows["day"].min()).to_numpy()
        size = int(days.max()) + 1
        best = best_delay(*(_weekly(days, rows[c].to_numpy(float), size) for c in ("positive", "cured")),
                          longest, least_days)
        delay, correlation = best or (None, None)
        return pd.DataFrame({"state_code": rows["state_code"].iloc[:1], "delay_days": pd.array([delay], "Int32"),
                             "correlation": pd.array([correlation], "Float64")})

    rows = counts.select("state_code", F.unix_date("date").alias("day"), "positive", "cured")
    return rows.groupBy("state_code").applyInPandas(found, "state_code long, delay_days int, correlation double")
