"""The daily bar feed: scanning it and resolving it to one version per key.

The feed is long form and not unique: a ``(ticker, date)`` key can be restated
later with corrected values, and whole rows are sometimes delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import nan_to_null
from marketlens.schemas import PRICE_COLUMNS


def price_universe_scan(bars: DataFrame, tickers: DataFrame | list[str],
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Bars of the given tickers with ``start <= date < end`` (either bound optional).

    ``tickers`` is a list or a one-column DataFrame of symbols (compared exactly,
    case and spaces included).  A list becomes an ``IN`` filter that reaches the
    Parquet scan; a DataFrame becomes a left-semi join, so a symbol list of any
    size stays on the executors.  Rows come back as delivered: repeats,
    restatements, nulls and NaN are kept.
    """
    out = bars
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") < F.lit(end).cast("date"))
    if isinstance(tickers, DataFrame):
        keys = tickers.select(F.col(tickers.columns[0]).alias("ticker")).where(F.col("ticker").isNotNull())
        out = out.join(keys.distinct(), "ticker", "left_semi")
    else:
        out = out.where(F.col("ticker").isin(list(tickers)))
    return out


def latest_bars(bars: DataFrame, keep_nan: bool = False) -> DataFrame:
    """One row per ``(ticker, date)``: the version with the latest ``ingested_at``.

    Rows that agree on ``(ticker, date, ingested_at)`` are copies, so ``max_by``
    per value column picks the latest version unambiguously.  This is a hash
    aggregate with a map-side partial step: redelivered copies of a hot key
    collapse before the shuffle, and the shuffle is spread over ``(ticker,
    date)``, not over the ticker alone.  NaN reads as NULL unless ``keep_nan``.
    """
    values = [F.max_by(c, "ingested_at").alias(c) for c in PRICE_COLUMNS]
    out = bars.groupBy("ticker", "date").agg(*values, F.max("ingested_at").alias("ingested_at"))
    if not keep_nan:
        out = out.select("ticker", "date", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
                         "ingested_at")
    return out
