"""Research over the whole universe: a return model, a backtest and an event study."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marketlens.operators.calendar import on_trading_days
from marketlens.operators.indicators import add_technical_features
from marketlens.operators.regression import LinearModel, fit_least_squares
from marketlens.operators.windows import ticker_window
from marketlens.plans.bars import technical_features
from marketlens.plans.news import daily_sentiment_job
from marketlens.session import Staged, work_dir
from marketlens.sources.tables import read_table

log = logging.getLogger(__name__)

MODEL_FEATURES = ["mom_5", "mom_20", "mom_60", "vol_20d", "dd_60d", "vol_z_20", "net_sentiment"]


def bar_gap_fill_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over each ticker's trading days, also where the feed skipped some."""
    rows = on_trading_days(*[read_table(spark, data_dir, t) for t in ("daily_bars", "instruments", "exchange_calendar")])
    return add_technical_features(rows)


def with_net_sentiment(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Adds ``net_sentiment``, the ticker's summed article labels of the day; 0 without articles."""
    daily = daily_sentiment_job(spark, data_dir).select("ticker", "date", F.col("finbert_label_sum").alias("_net"))
    return (features.join(daily, ["ticker", "date"], "left")
            .withColumn("net_sentiment", F.coalesce("_net", F.lit(0))).drop("_net"))


def fit_forward_returns(bars: DataFrame, split_day: str) -> tuple[LinearModel, DataFrame]:
    """The model of ``ret_fwd_5d`` learnt before ``split_day``, and its predictions from then on.

    A bar is for training if the bar that its label reaches is dated before ``split_day``; so
    no later price has a part in the coefficients.
    """
    split = F.lit(split_day).cast("date")
    complete = bars.dropna(subset=MODEL_FEATURES)
    model = fit_least_squares(complete.where(F.col("label_date") < split), MODEL_FEATURES, "ret_fwd_5d")
    later = complete.where(F.col("date") >= split).select("ticker", "date", model.predict().alias("prediction"), "ret_fwd_5d")
    return model, later


def forward_return_model(spark: SparkSession, data_dir: str, split_day: str = "2025-01-01", out_dir: str | None = None) -> DataFrame:
    """Predicted five-day returns of all bars since ``split_day``, from indicators and sentiment.

    The coefficients are saved under ``<out_dir>/coefficients`` and the mean squared error on the
    predicted bars whose return is known under ``<out_dir>/error``.
    """
    features = technical_features(spark, data_dir).withColumn("label_date", F.lead("date", 5).over(ticker_window()))
    columns = ["ticker", "date", "label_date", "ret_fwd_5d", *MODEL_FEATURES]
    # Read twice: to fit and to predict.
    bars = Staged(with_net_sentiment(spark, data_dir, features).select(*columns), "model_bars").df
    model, predicted = fit_forward_returns(bars, split_day)
    out_dir = out_dir or work_dir(spark, "forward_return_model")
    weights = [*model.coefficients.items(), ("intercept", model.intercept)]
    spark.createDataFrame(weights, "feature string, coefficient double").coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    error = predicted.agg(F.avg((F.col("prediction") - F.col("ret_fwd_5d")) ** 2).alias("mean_squared_error"),
                          F.count("ret_fwd_5d").alias("n_bars"))
    error.write.mode("overwrite").parquet(f"{out_dir}/error")
    log.info("five-day returns: fitted on %d bars, %s", model.n_rows, spark.read.parquet(f"{out_dir}/error").first())
    return predicted


def backtest(bars: DataFrame) -> DataFrame:
    """Daily return, growth and drawdown of holding all uptrends without bad news, beside the whole market.

    ``bars`` holds ``date, trend_20_50_up, ret_fwd_1d, net_sentiment``.  Averages come first, so the window
    that compounds them has one row for each date, whatever the number of tickers.
    """
    held = (F.col("trend_20_50_up") == 1) & (F.col("net_sentiment") >= 0)
    daily = bars.where("ret_fwd_1d IS NOT NULL").groupBy("date").agg(
        F.count_if(held).alias("n_held"), F.coalesce(F.avg(F.when(held, F.col("ret_fwd_1d"))), F.lit(0.0)).alias("ret"),
        F.avg("ret_fwd_1d").alias("market_ret"))
    so_far = W.orderBy("date").rowsBetween(W.unboundedPreceding, 0)
    grown = daily.withColumns({"growth": F.product(1 + F.col("ret")).over(so_far),
                               "market_growth": F.product(1 + F.col("market_ret")).over(so_far)})
    peak = F.greatest(F.max("growth").over(so_far), F.lit(1.0))
    return grown.select("date", "n_held", "ret", "growth", (F.col("growth") / peak - 1).alias("drawdown"), "market_ret", "market_growth")


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the combined trend and news signal over all tickers."""
    return backtest(with_net_sentiment(spark, data_dir, technical_features(spark, data_dir)))


#: Calendar days at a month's end within which a ticker must have traded, and the least volatility that sizes a position.
MONTH_END_DAYS, LEAST_VOLATILITY = 5, 0.001


def monthly_positions(bars: DataFrame) -> DataFrame:
    """Target weights of each month's uptrends, in inverse proportion to risk, beside the drifted ones of the month before.

    ``bars`` holds ``ticker, date, adj_close, trend_20_50_up, vol_20d``.  A position moves with the last known
    price.  Each position gives a row to its own month and one to the next, so months need no join.
    """
    state = F.struct("date", "adj_close", "trend_20_50_up", "vol_20d")
    months = bars.groupBy("ticker", F.last_day("date").alias("month_end")).agg(
        F.max_by(state, "date").alias("last"), F.max_by("adj_close", F.when(F.col("adj_close").isNotNull(), F.col("date"))).alias("price"))
    by_month = W.partitionBy("ticker").orderBy("month_end")
    next_end = F.last_day(F.date_add("month_end", 1))
    next_price = F.when(F.lead("month_end").over(by_month) == next_end, F.lead("price").over(by_month))
    months = months.withColumns({"next_end": next_end, "growth": F.coalesce(next_price, F.col("price")) / F.nullif(F.col("price"), F.lit(0.0))})
    chosen = months.where((F.datediff("month_end", "last.date") < MONTH_END_DAYS) & (F.col("last.adj_close") > 0)
                          & (F.col("last.trend_20_50_up") == 1) & (F.col("last.vol_20d") >= LEAST_VOLATILITY))
    share = 1 / F.col("last.vol_20d")
    sized = chosen.withColumn("weight", share / F.sum(share).over(W.partitionBy("month_end")))
    entry = lambda month, target, moved: F.struct(month.alias("month_end"), target.alias("target_weight"), moved.alias("moved"))
    both = sized.select("ticker", F.inline(F.array(entry(F.col("month_end"), F.col("weight"), F.lit(0.0)),
                                                   entry(F.col("next_end"), F.lit(0.0), F.col("weight") * F.col("growth")))))
    rows = both.groupBy("month_end", "ticker").agg(F.sum("target_weight").alias("target_weight"), F.sum("moved").alias("moved"))
    drifted = F.coalesce(F.try_divide("moved", F.sum("moved").over(W.partitionBy("month_end"))), F.lit(0.0))
    latest = bars.agg(F.last_day(F.max("date")).alias("latest"))
    return (rows.select("month_end", "ticker", "target_weight", drifted.alias("drifted_weight"))
            .join(F.broadcast(latest), F.col("month_end") <= F.col("latest")).drop("latest"))


def risk_weighted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's portfolio of all tickers in an uptrend, sized by risk, beside what the last one has become."""
    columns = ["ticker", "date", "adj_close", "trend_20_50_up", "vol_20d"]
    return monthly_positions(technical_features(spark, data_dir).select(*columns))


#: Bars before and after an event that are looked at, and days within which news waits for a bar.
EVENT_REACH, NEWS_WAIT_DAYS = 5, 5


def event_study(returns: DataFrame, daily: DataFrame, reach: int = EVENT_REACH, wait_days: int = NEWS_WAIT_DAYS) -> DataFrame:
    """Mean abnormal return at each offset from good and bad news, in bars.

    ``returns`` holds ``ticker, date, ret_1d``; ``daily`` the daily sentiment.  An abnormal return is what a
    ticker earned beyond the plain mean of all tickers that day.  News goes to the ticker's
    first bar from its day on, within ``wait_days``: as rows between the bars, it finds the bar by
    a window instead of a range join.
    """
    market = returns.groupBy("date").agg(F.avg("ret_1d").alias("market"))
    bars = returns.join(market, "date").select("ticker", "date", (F.col("ret_1d") - F.col("market")).alias("abnormal"), F.lit(True).alias("is_bar"))
    news = daily.select("ticker", "date", F.col("finbert_label_sum").alias("label"), F.lit(False).alias("is_bar"))
    # On one day news comes before the bar.
    ahead = W.partitionBy("ticker").orderBy("date", "is_bar").rowsBetween(0, W.unboundedFollowing)
    bar_day = F.first(F.when(F.col("is_bar"), F.col("date")), ignorenulls=True).over(ahead)
    placed = bars.unionByName(news, allowMissingColumns=True).withColumn("bar_date", bar_day).where(F.datediff("bar_date", "date") <= wait_days)
    by_bar = placed.groupBy("ticker", F.col("bar_date").alias("date")).agg(F.max("abnormal").alias("abnormal"), F.sum("label").alias("net"))

    order = ticker_window()
    offsets = range(-reach, reach + 1)
    around = F.array(*[F.struct(F.lit(k).alias("offset"), (F.lead if k > 0 else F.lag)("abnormal", abs(k)).over(order).alias("abnormal")) for k in offsets])
    direction = F.when(F.col("net") > 0, "positive").when(F.col("net") < 0, "negative")
    events = (by_bar.select(direction.alias("direction"), around.alias("around")).where("direction IS NOT NULL")
              .select("direction", F.inline("around")))
    stats = events.groupBy("direction", "offset").agg(F.count("abnormal").alias("n_events"), F.avg("abnormal").alias("mean_abnormal"),
                                                      F.stddev_samp("abnormal").alias("deviation"))
    every = returns.sparkSession.range(1).select(F.explode(F.array(F.lit("negative"), F.lit("positive"))).alias("direction")).select(
        "direction", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("offset"))
    t_stat = F.when((F.col("n_events") >= 2) & (F.col("deviation") > 0), F.col("mean_abnormal") / (F.col("deviation") / F.sqrt("n_events")))
    so_far = W.partitionBy("direction").orderBy("offset").rowsBetween(W.unboundedPreceding, 0)
    return every.join(stats, ["direction", "offset"], "left").select(
        "direction", "offset", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"), "mean_abnormal", t_stat.alias("t_stat"),
        F.sum(F.coalesce("mean_abnormal", F.lit(0.0))).over(so_far).alias("cum_abnormal"))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices move, beyond the whole market, in the bars before and after good and bad news."""
    return event_study(technical_features(spark, data_dir).select("ticker", "date", "ret_1d"), daily_sentiment_job(spark, data_dir))
