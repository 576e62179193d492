"""Returns and look-ahead labels of the adjusted close, per ticker in date order.

Simple returns and momentum use the forward-filled price ``pf`` (the last
non-null ``adj_close`` up to the row), so a missing price gives a zero return
and the next price returns against the last known one.  Log returns are never
filled.  Division by zero and the log of a non-positive price give NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div
from marketlens.operators.windows import add_rolling, forward_filled, running, ticker_window

ANNUALISATION = math.sqrt(252)


def add_price_helpers(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """Adds ``_pf`` (forward-filled price) and ``_lp`` (log price, NULL unless > 0)."""
    p = F.col(price)
    return df.withColumns({
        "_pf": forward_filled(p),
        "_lp": F.when(p > 0, F.ln(p)),
    })


def add_daily_returns(df: DataFrame, price: str = "adj_close", fill: bool = True) -> DataFrame:
    """Adds ``ret_1d`` (simple, filled) and ``log_ret_1d`` (log, not filled)."""
    w = ticker_window()
    base = F.col("_pf") if fill else F.col(price)
    out = df if "_pf" in df.columns else add_price_helpers(df, price)
    return out.withColumns({
        "ret_1d": safe_div(base, F.lag(base, 1).over(w)) - 1,
        "log_ret_1d": F.col("_lp") - F.lag("_lp", 1).over(w),
    })


def add_forward_returns(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """Adds the labels ``ret_fwd_1d`` (next row's ``ret_1d``) and ``ret_fwd_5d``.

    They look ahead: use them only as training targets, never as inputs.
    """
    w = ticker_window()
    out = df if "_pf" in df.columns else add_price_helpers(df, price)
    if "ret_1d" not in out.columns:
        out = add_daily_returns(out, price)
    return out.withColumns({
        "ret_fwd_1d": F.lead("ret_1d", 1).over(w),
        "ret_fwd_5d": safe_div(F.lead("_pf", 5).over(w), F.col("_pf")) - 1,
    })


def add_rolling_volatility(df: DataFrame, windows=(10, 20, 60)) -> DataFrame:
    """Adds ``vol_<n>d``: annualised sample deviation of ``log_ret_1d`` over full windows."""
    out = add_rolling(df, {f"_vol_{n}": ("std", "log_ret_1d", n, n) for n in windows})
    return out.withColumns({f"vol_{n}d": F.col(f"_vol_{n}") * F.lit(ANNUALISATION) for n in windows}).drop(
        *[f"_vol_{n}" for n in windows])


def add_return_features(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """The processed-price columns: ``ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d``."""
    out = add_forward_returns(add_daily_returns(add_price_helpers(df, price)), price)
    return add_rolling_volatility(out, windows=(20,)).drop("_pf", "_lp")


def cumulative_growth(returns: DataFrame, tickers: list[str], common_dates: bool = True) -> DataFrame:
    """Growth of one unit per ticker, compounded over its daily returns.

    ``returns`` holds one row per ``(ticker, date)`` with ``ret_1d``.  With
    ``common_dates`` only the dates on which every listed ticker has a return
    count (at most one row per calendar day, so the semi join's build side is
    small).  The running product is an incremental window frame: one step per row.
    """
    r = (returns.where(F.col("ticker").isin(list(tickers)) & F.col("ret_1d").isNotNull())
         .select("ticker", "date", "ret_1d"))
    if common_dates:
        complete = (r.groupBy("date").agg(F.count("*").alias("_n"))
                    .where(F.col("_n") == len(set(tickers))).select("date"))
        r = r.join(complete, "date", "left_semi")
    return r.select(
        "ticker", "date",
        F.product(1 + F.col("ret_1d")).over(running()).alias("growth"),
    )
