"""Laying bars on the trading days of their exchange, so that windows count days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null
from marketlens.operators.windows import whole
from marketlens.schemas import PRICE_COLUMNS

#: Tickers whose trading days one task unfolds, some thousand rows each.
TICKERS_PER_TASK = 100


def on_trading_days(bars: DataFrame, instruments: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per ticker and trading day, from its first to its last bar on such a day.

    ``bars`` is the feed as delivered; of several versions of a bar the latest counts, and NaN
    reads as NULL.  ``has_bar`` tells whether the feed has the day at all; if not, the six
    values are NULL.  Bars on other days are left out, as are tickers without an instrument or
    a calendar.

    The calendar days join the feed as further rows before versions are resolved, so both
    take one exchange.  An exchange's days are one array, a few thousand dates long, which is
    unfolded for each of its tickers; nothing is joined on the exchange and date of a bar.
    Tickers are dealt out before that: as rows they are so few that one task would get them all.
    """
    days = calendar.groupBy("exchange").agg(F.collect_set("date").alias("days"))
    tasks = -(-instruments.count() // TICKERS_PER_TASK) or 1
    spans = (bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .join(instruments.select("ticker", "exchange").distinct(), "ticker")
             .repartition(tasks, "ticker").join(F.broadcast(days), "exchange"))
    trading_days = spans.select("ticker", F.explode(F.filter("days", lambda d: d.between(F.col("first"), F.col("last")))).alias("date"),
                                F.lit(True).alias("is_trading_day"))
    rows = bars.select("ticker", "date", *PRICE_COLUMNS, "ingested_at").unionByName(trading_days, allowMissingColumns=True)
    merged = rows.groupBy("ticker", "date").agg(
        *[F.max_by(c, "ingested_at").alias(c) for c in PRICE_COLUMNS],
        F.max("is_trading_day").alias("is_trading_day"), (F.count("ingested_at") > 0).alias("has_bar"))
    day_of_bar = F.when(F.col("has_bar"), F.col("date"))
    return (merged.where("is_trading_day")
            .withColumns({"_first": F.min(day_of_bar).over(whole()), "_last": F.max(day_of_bar).over(whole())})
            .where(F.col("date").between(F.col("_first"), F.col("_last")))
            .select("ticker", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "has_bar"))
