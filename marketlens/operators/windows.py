"""Per-ticker windows in date order, counted in rows (trading days), not days.

Every window here uses the same partitioning and ordering, so however many are
chained, Spark plans one exchange on the ticker and one sort; the window
operators run back to back on the sorted partitions.  After resolution a ticker
holds at most one row per calendar day, so a partition's size is bounded by the
calendar, not by the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window(key: str = "ticker", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """The ``n`` rows ending at the current row."""
    return ticker_window(key, order).rowsBetween(-(n - 1), 0)


def running(key: str = "ticker", order: str = "date") -> WindowSpec:
    """All rows up to and including the current row."""
    return ticker_window(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str = "ticker") -> WindowSpec:
    return Window.partitionBy(key)


def forward_filled(col: str | Column, key: str = "ticker", order: str = "date") -> Column:
    """The last non-null value up to the current row."""
    c = F.col(col) if isinstance(col, str) else col
    return F.last(c, ignorenulls=True).over(running(key, order))


ROLLING_FUNCTIONS = {"avg": F.avg, "std": F.stddev_samp, "max": F.max, "min": F.min}


def add_rolling(df, specs: dict, key: str = "ticker", order: str = "date"):
    """Add several trailing-window statistics, sharing identical window aggregates.

    ``specs`` maps an output name to ``(function, column, n, min_count)`` with
    ``function`` one of ``avg``, ``std``, ``max``, ``min``.  Each distinct
    ``(function, column, n)`` aggregate and each ``(column, n)`` count is computed
    once, all in one window operator, however many outputs use it; a sliding
    frame re-aggregates its rows as it moves, so duplicates would cost a full
    pass each.
    """
    raw = {}
    final = {}
    for name, (fn, col, n, m) in specs.items():
        w = trailing(n, key, order)
        count_name = f"_cnt_{col}_{n}"
        value_name = f"_{fn}_{col}_{n}"
        raw.setdefault(count_name, F.count(col).over(w))
        raw.setdefault(value_name, ROLLING_FUNCTIONS[fn](col).over(w))
        final[name] = F.when(F.col(count_name) >= m, F.col(value_name))
    return df.withColumns(raw).withColumns(final).drop(*raw)
