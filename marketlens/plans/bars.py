"""Jobs over the daily bar feed: returns, labels, indicators and views of the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.indicators import (
    add_dollar_volume,
    add_drawdown,
    add_momentum,
    add_moving_averages,
    add_price_channel,
    add_technical_features,
    add_trend_flags,
    add_volume_stats,
)
from marketlens.operators.returns import (
    add_daily_returns,
    add_forward_returns,
    add_price_helpers,
    add_rolling_volatility,
    cumulative_growth,
)
from marketlens.operators.windows import ticker_window
from marketlens.sources.bars import latest_bars, price_universe_scan
from marketlens.sources.tables import read_table

# The four curated funds shown side by side in the wide views.
CURATED_FUNDS = ["NQX", "UQX", "BLX", "LTB"]


def resolved_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar panel: one row per ``(ticker, date)``, latest version, NaN as NULL."""
    return latest_bars(read_table(spark, data_dir, "daily_bars"))


def etf_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_table(spark, data_dir, "instruments")
    return inst.where(F.col("asset_class") == "etf").select("ticker")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and log one-row returns of the adjusted close per ticker."""
    out = add_daily_returns(add_price_helpers(resolved_bars(spark, data_dir)))
    return out.select("ticker", "date", "ret_1d", "log_ret_1d")


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-ahead labels over the next one and five rows per ticker."""
    out = add_forward_returns(add_daily_returns(add_price_helpers(resolved_bars(spark, data_dir))))
    return out.select("ticker", "date", "ret_fwd_1d", "ret_fwd_5d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised 10/20/60-row volatility of daily log returns."""
    out = add_daily_returns(add_price_helpers(resolved_bars(spark, data_dir)))
    out = add_rolling_volatility(out, windows=(10, 20, 60))
    return out.select("ticker", "date", "vol_10d", "vol_20d", "vol_60d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages of the adjusted close over 10, 20, 50 and 200 rows."""
    out = add_moving_averages(resolved_bars(spark, data_dir))
    return out.select("ticker", "date", "sma_10", "sma_20", "sma_50", "sma_200")


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend-state flags from the moving averages."""
    out = add_trend_flags(add_moving_averages(resolved_bars(spark, data_dir), windows=(20, 50, 200)))
    return out.select("ticker", "date", "trend_20_50_up", "trend_50_200_up")


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over the last 5, 20 and 60 rows."""
    out = add_momentum(add_price_helpers(resolved_bars(spark, data_dir)))
    return out.select("ticker", "date", "mom_5", "mom_20", "mom_60")


def rolling_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fall from the 60-row peak of the adjusted close."""
    return add_drawdown(resolved_bars(spark, data_dir)).select("ticker", "date", "dd_60d")


def volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean and z-score of volume over 20 and 60 rows."""
    out = add_volume_stats(resolved_bars(spark, data_dir))
    return out.select("ticker", "date", "vol_ma_20", "vol_ma_60", "vol_z_20", "vol_z_60")


def price_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the 20-row high and low, with touch flags."""
    out = add_price_channel(resolved_bars(spark, data_dir))
    return out.select("ticker", "date", "dist_to_20d_high", "dist_to_20d_low",
                      "breakout_20d_high", "breakdown_20d_low")


def dollar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded value per bar."""
    return add_dollar_volume(resolved_bars(spark, data_dir)).select("ticker", "date", "dollar_vol")


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 34 columns of the feature panel over the whole landed bar history."""
    bars = resolved_bars(spark, data_dir).drop("ingested_at")
    return add_technical_features(bars)


def features_window_slice(spark: SparkSession, data_dir: str, start: str = "2024-01-01",
                          end: str = "2025-01-01") -> DataFrame:
    """Features of the ETFs for ``start <= date < end``, computed over full history.

    The ticker restriction is a semi join applied to the raw feed, before the
    version aggregate and the windows, so other tickers are never shuffled; the
    date range is applied after the windows, so they reach back before ``start``
    and labels reach past ``end``.
    """
    feed = read_table(spark, data_dir, "daily_bars").join(etf_tickers(spark, data_dir), "ticker", "left_semi")
    feats = add_technical_features(latest_bars(feed).drop("ingested_at"))
    return (feats.where((F.col("date") >= F.lit(start).cast("date"))
                        & (F.col("date") < F.lit(end).cast("date")))
            .select("ticker", "date", "adj_close", "ret_1d", "ret_fwd_5d", "vol_20d", "sma_200",
                    "mom_60", "dd_60d", "vol_z_60", "breakout_20d_high"))


def latest_features_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's indicator row at its last bar.

    The last row is found with ``lead(date) IS NULL`` on the features' own
    window, so no further shuffle is needed.
    """
    feats = technical_features(spark, data_dir)
    feats = feats.withColumn("_is_last", F.lead("date", 1).over(ticker_window()).isNull())
    return (feats.where("_is_last")
            .select("ticker", "date", "adj_close", "ret_1d", "vol_20d", "sma_50", "sma_200",
                    "trend_50_200_up", "mom_20", "dd_60d", "vol_z_20"))


def trend_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a trend flag changes state (1: crossed up, 0: crossed down)."""
    flags = add_trend_flags(add_moving_averages(resolved_bars(spark, data_dir), windows=(20, 50, 200)))
    w = ticker_window()
    names = ("trend_20_50_up", "trend_50_200_up")
    flags = flags.withColumns({f"_prev_{f}": F.lag(f, 1).over(w) for f in names})
    events = F.array(*[
        F.when(F.col(f) != F.col(f"_prev_{f}"),
               F.struct(F.lit(f).alias("flag"), F.col(f).alias("new_value")))
        for f in names
    ])
    return (flags.select("ticker", "date", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
            .select("ticker", "date", "e.flag", "e.new_value"))


def ticker_series(spark: SparkSession, data_dir: str, ticker: str = "NQX") -> DataFrame:
    """One fund's price, return, volatility and averages, in date order, for inspection.

    The ticker filter is on the window's partition key, so it reaches the scan.
    """
    bars = resolved_bars(spark, data_dir).where(F.col("ticker") == ticker)
    out = add_daily_returns(add_price_helpers(bars))
    out = add_rolling_volatility(out, windows=(20,))
    out = add_moving_averages(out, windows=(20, 50))
    return out.select("date", "adj_close", "ret_1d", "vol_20d", "sma_20", "sma_50").orderBy("date")


def prices_wide_pivot(spark: SparkSession, data_dir: str, tickers=tuple(CURATED_FUNDS)) -> DataFrame:
    """Adjusted closes of the given funds side by side, on the dates all of them share."""
    tickers = list(tickers)
    bars = resolved_bars(spark, data_dir).where(F.col("ticker").isin(tickers))
    wide = bars.groupBy("date").pivot("ticker", tickers).agg(F.max("adj_close"))
    complete = None
    for t in tickers:
        cond = F.col(t).isNotNull()
        complete = cond if complete is None else complete & cond
    return wide.where(complete).select("date", *tickers)


def cumulative_growth_job(spark: SparkSession, data_dir: str, tickers=tuple(CURATED_FUNDS)) -> DataFrame:
    """Growth of one unit per fund over the dates on which every fund has a return."""
    tickers = list(tickers)
    bars = resolved_bars(spark, data_dir).where(F.col("ticker").isin(tickers))
    rets = add_daily_returns(add_price_helpers(bars))
    return cumulative_growth(rets, tickers)


def price_universe(spark: SparkSession, data_dir: str, start: str = "2020-01-01",
                   end: str | None = None) -> DataFrame:
    """Landed bars of every ETF in the instrument table from ``start``, as delivered."""
    bars = read_table(spark, data_dir, "daily_bars")
    return price_universe_scan(bars, etf_tickers(spark, data_dir), start=start, end=end)


def latest_bar_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's most recent bar with an adjusted close."""
    bars = resolved_bars(spark, data_dir).where(F.col("adj_close").isNotNull())
    return bars.groupBy("ticker").agg(
        F.max("date").alias("date"),
        F.max_by("adj_close", "date").alias("adj_close"),
        F.max_by("volume", "date").alias("volume"),
        F.max_by("ingested_at", "date").alias("ingested_at"),
    )
