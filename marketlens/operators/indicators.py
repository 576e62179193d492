"""Technical indicators of the daily price panel, per ticker in date order.

All windows count rows.  A moving statistic is NULL until its window holds the
required number of non-null values; flags are 0 whenever a comparison involves
a NULL.  Every expression is a JVM built-in, and all of them share one window
partitioning (see :mod:`marketlens.operators.windows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div
from marketlens.operators.returns import (
    ANNUALISATION,
    add_daily_returns,
    add_forward_returns,
    add_price_helpers,
)
from marketlens.operators.windows import add_rolling, ticker_window
from marketlens.schemas import FEATURE_COLUMNS

SMA_WINDOWS = (10, 20, 50, 200)
MOMENTUM_LAGS = (5, 20, 60)
VOLUME_WINDOWS = ((20, 5), (60, 10))  # (rows, minimum non-null volumes)
CHANNEL_ROWS = 20
DRAWDOWN_ROWS, DRAWDOWN_MIN = 60, 20


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _sma_specs(price: str = "adj_close", windows=SMA_WINDOWS) -> dict:
    return {f"sma_{n}": ("avg", price, n, n) for n in windows}


def _volume_specs(volume: str = "volume", windows=VOLUME_WINDOWS) -> dict:
    specs = {}
    for n, m in windows:
        specs[f"vol_ma_{n}"] = ("avg", volume, n, m)
        specs[f"_vol_sd_{n}"] = ("std", volume, n, m)
    return specs


def _price_window_specs(price: str = "adj_close", n: int = CHANNEL_ROWS) -> dict:
    return {
        "_peak": ("max", price, DRAWDOWN_ROWS, DRAWDOWN_MIN),
        "_hi": ("max", price, n, n),
        "_lo": ("min", price, n, n),
    }


def _finish_drawdown(df: DataFrame, price: str = "adj_close") -> DataFrame:
    return df.withColumn("dd_60d", safe_div(F.col(price), F.col("_peak")) - 1).drop("_peak")


def _finish_volume(df: DataFrame, volume: str = "volume", windows=VOLUME_WINDOWS) -> DataFrame:
    cols = {f"vol_z_{n}": safe_div(F.col(volume) - F.col(f"vol_ma_{n}"), F.col(f"_vol_sd_{n}"))
            for n, _ in windows}
    return df.withColumns(cols).drop(*[f"_vol_sd_{n}" for n, _ in windows])


def _finish_channel(df: DataFrame, price: str = "adj_close", n: int = CHANNEL_ROWS) -> DataFrame:
    p = F.col(price)
    return df.withColumns({
        f"dist_to_{n}d_high": safe_div(p, F.col("_hi")) - 1,
        f"dist_to_{n}d_low": safe_div(p, F.col("_lo")) - 1,
        f"breakout_{n}d_high": _flag(p >= F.col("_hi")),
        f"breakdown_{n}d_low": _flag(p <= F.col("_lo")),
    }).drop("_hi", "_lo")


def add_moving_averages(df: DataFrame, price: str = "adj_close", windows=SMA_WINDOWS) -> DataFrame:
    """``sma_<n>``: mean price over full windows of ``n`` non-null prices."""
    return add_rolling(df, _sma_specs(price, windows))


def add_trend_flags(df: DataFrame) -> DataFrame:
    """1 while the faster average is strictly above the slower one, else 0 (a state)."""
    return df.withColumns({
        "trend_20_50_up": _flag(F.col("sma_20") > F.col("sma_50")),
        "trend_50_200_up": _flag(F.col("sma_50") > F.col("sma_200")),
    })


def add_momentum(df: DataFrame, lags=MOMENTUM_LAGS) -> DataFrame:
    """``mom_<k>``: forward-filled price over the one ``k`` rows earlier, minus one."""
    w = ticker_window()
    out = df if "_pf" in df.columns else add_price_helpers(df)
    return out.withColumns({
        f"mom_{k}": safe_div(F.col("_pf"), F.lag("_pf", k).over(w)) - 1 for k in lags
    })


def add_drawdown(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """``dd_60d``: current fall from the 60-row peak, given 20 non-null prices (<= 0)."""
    peak = {"_peak": _price_window_specs(price)["_peak"]}
    return _finish_drawdown(add_rolling(df, peak), price)


def add_volume_stats(df: DataFrame, volume: str = "volume", windows=VOLUME_WINDOWS) -> DataFrame:
    """``vol_ma_<n>`` and ``vol_z_<n>`` over the trailing ``n`` rows with a minimum count.

    The z-score is NULL for a NULL volume or a zero deviation (constant volume).
    """
    return _finish_volume(add_rolling(df, _volume_specs(volume, windows)), volume, windows)


def add_dollar_volume(df: DataFrame, price: str = "adj_close", volume: str = "volume") -> DataFrame:
    """``dollar_vol``: adjusted close times volume."""
    return df.withColumn("dollar_vol", F.col(price) * F.col(volume))


def add_price_channel(df: DataFrame, price: str = "adj_close", n: int = CHANNEL_ROWS) -> DataFrame:
    """Distance to the ``n``-row high and low (today included) and touch flags."""
    specs = {k: v for k, v in _price_window_specs(price, n).items() if k != "_peak"}
    return _finish_channel(add_rolling(df, specs), price, n)


def add_technical_features(bars: DataFrame) -> DataFrame:
    """The full feature panel: processed-price columns plus 21 indicator columns.

    ``bars`` holds one row per ``(ticker, date)`` with the six price columns.
    Extra input columns are kept after the feature columns.  All trailing
    statistics are requested together, so each distinct window aggregate is
    computed once.
    """
    extras = [c for c in bars.columns if c not in FEATURE_COLUMNS]
    out = add_forward_returns(add_daily_returns(add_price_helpers(bars)))
    out = add_momentum(out)
    specs = {f"_vol_{n}": ("std", "log_ret_1d", n, n) for n in (10, 20, 60)}
    specs.update(_sma_specs())
    specs.update(_volume_specs())
    specs.update(_price_window_specs())
    out = add_rolling(out, specs)
    out = out.withColumns({f"vol_{n}d": F.col(f"_vol_{n}") * F.lit(ANNUALISATION) for n in (10, 20, 60)})
    out = _finish_channel(_finish_volume(_finish_drawdown(add_trend_flags(out))))
    out = add_dollar_volume(out)
    return out.select(*FEATURE_COLUMNS, *[c for c in extras if not c.startswith("_")])
