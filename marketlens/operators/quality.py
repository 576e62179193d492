"""Data-quality reports over the bar feed and the processed price table.

Each report is a DataFrame.  Counting rows per key is done in two aggregation
levels where copies matter: first per ``(ticker, date, ingested_at)``, which
collapses redelivered copies map-side before any shuffle, then per
``(ticker, date)``.  No key's rows are ever gathered in one place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.windows import ticker_window
from marketlens.schemas import PRICE_COLUMNS

log = logging.getLogger(__name__)


def _versions(bars: DataFrame) -> DataFrame:
    """One row per delivered version ``(ticker, date, ingested_at)`` with its row count."""
    return bars.groupBy("ticker", "date", "ingested_at").agg(F.count("*").alias("_copies"))


def duplicate_keys(bars: DataFrame, keys=("ticker", "date")) -> DataFrame:
    """Keys delivered more than once: ``n_rows``, ``n_extra`` (rows beyond the first), ``n_versions``."""
    keys = list(keys)
    if "ingested_at" in bars.columns:
        per_version = bars.groupBy(*keys, "ingested_at").agg(F.count("*").alias("_copies"))
        per_key = per_version.groupBy(*keys).agg(
            F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
    else:
        per_key = bars.groupBy(*keys).agg(F.count("*").alias("n_rows"),
                                          F.lit(1).cast("long").alias("n_versions"))
    return (per_key.where(F.col("n_rows") > 1)
            .select(*keys, "n_rows", (F.col("n_rows") - 1).alias("n_extra"), "n_versions"))


def missing_values(table: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column (NULL, and NaN in floating columns), only columns that have any.

    One global aggregation: every task counts its rows and a single tiny final
    step adds the per-task counts.
    """
    columns = columns or table.columns
    types = dict(table.dtypes)
    counts = []
    for c in columns:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(c))
    wide = table.agg(*counts)
    long = wide.unpivot([], columns, "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0).select(
        "column_name", F.col("n_missing").cast(T.LongType()).alias("n_missing"))


def calendar_gaps(bars: DataFrame, threshold: int = 5) -> DataFrame:
    """Tickers whose largest day gap between consecutive distinct dates exceeds ``threshold``."""
    dates = bars.select("ticker", "date").distinct()
    gaps = dates.withColumn("_gap", F.datediff("date", F.lag("date", 1).over(ticker_window())))
    per_ticker = gaps.groupBy("ticker").agg(F.max("_gap").alias("max_gap_days"))
    return (per_ticker.where(F.col("max_gap_days") > threshold)
            .select("ticker", F.col("max_gap_days").cast("int").alias("max_gap_days")))


def coverage_summary(bars: DataFrame) -> DataFrame:
    """Per ticker: span, distinct dates, delivered rows, empty bars and restated dates.

    ``n_empty`` counts dates whose latest version has all six values NULL or
    NaN; ``n_restated`` counts dates with more than one distinct ``ingested_at``.
    """
    empty = F.lit(True)
    for c in PRICE_COLUMNS:
        empty = empty & (F.col(c).isNull() | F.isnan(c))
    per_key = bars.groupBy("ticker", "date").agg(
        F.count("*").alias("_rows"),
        F.max_by(empty, "ingested_at").alias("_empty"),
        (F.min("ingested_at") != F.max("ingested_at")).alias("_restated"),
    )
    return per_key.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("n_bars"),
        F.sum("_rows").alias("n_rows"),
        F.count_if("_empty").alias("n_empty"),
        F.count_if("_restated").alias("n_restated"),
    )


def restatements(bars: DataFrame) -> DataFrame:
    """Keys delivered in more than one version, and whether close or volume changed.

    The first and latest versions are compared with null-safe equality, under
    which NULL equals NULL and NaN equals NaN but neither equals a number.
    """
    versions = bars.groupBy("ticker", "date", "ingested_at").agg(
        F.first("close").alias("close"), F.first("volume").alias("volume"))
    per_key = versions.groupBy("ticker", "date").agg(
        F.count("*").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("close", "ingested_at").alias("_c0"),
        F.max_by("close", "ingested_at").alias("_c1"),
        F.min_by("volume", "ingested_at").alias("_v0"),
        F.max_by("volume", "ingested_at").alias("_v1"),
    )
    return per_key.where(F.col("n_versions") > 1).select(
        "ticker", "date", "n_versions", "first_ingested_at", "last_ingested_at",
        (~F.col("_c0").eqNullSafe(F.col("_c1"))).alias("close_changed"),
        (~F.col("_v0").eqNullSafe(F.col("_v1"))).alias("volume_changed"),
    )


def source_differences(feed: DataFrame, files: DataFrame, values=("adj_close", "volume")) -> DataFrame:
    """Keys on which two sources of bars disagree about any of ``values``, with both sides' values.

    Both hold one row per ``(ticker, date)``.  Only tickers that both have are compared.
    Missing values are equal to each other and to those of a missing row, and differ from
    every number.  One full outer join on the key; the ticker filter is a semi join on either side.
    """
    tickers = feed.select("ticker").distinct().intersect(files.select("ticker").distinct())

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(tickers, "ticker", "left_semi").select(
            "ticker", "date", F.lit(True).alias(f"in_{name}"), *[F.col(v).alias(f"{name}_{v}") for v in values])

    both = side(feed, "feed").join(side(files, "file"), ["ticker", "date"], "full")
    differs = F.lit(False)
    for v in values:
        differs = differs | ~F.col(f"feed_{v}").eqNullSafe(F.col(f"file_{v}"))
    return both.where(differs).select(
        "ticker", "date", *[F.coalesce(f"in_{n}", F.lit(False)).alias(f"in_{n}") for n in ("feed", "file")],
        *[f"{n}_{v}" for v in values for n in ("feed", "file")])


def save_report(report: DataFrame, path: str) -> int:
    """Write a report in full as Parquet at ``path``, log its row count and return it."""
    report.write.mode("overwrite").parquet(path)
    n = report.sparkSession.read.schema(report.schema).parquet(path).count()
    if n:
        log.warning("%d rows reported in %s", n, path)
    return n
