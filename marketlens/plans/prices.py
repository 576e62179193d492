"""Processed price table jobs: build, check, save, reuse and load.

The processed table has one row per ``(ticker, date)`` with the six price
columns, ``ret_1d``, ``log_ret_1d``, the labels ``ret_fwd_1d``/``ret_fwd_5d`` and
``vol_20d``.  It can be built from wide download files or from the long bar feed.
A build runs the quality checks (duplicate keys are fatal, missing values and
calendar gaps are warnings), saves the table, and returns the saved table read
back.  A saved table is reused unless a rebuild is forced.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.distribution import return_histogram as histogram_of
from marketlens.operators.distribution import return_quantiles
from marketlens.operators.quality import (
    calendar_gaps,
    coverage_summary,
    duplicate_keys,
    missing_values,
    restatements,
    save_report,
    source_differences,
)
from marketlens.operators.returns import add_daily_returns, add_price_helpers, add_return_features
from marketlens.plans.bars import CURATED_FUNDS, resolved_bars
from marketlens.schemas import PROCESSED_PRICE_COLUMNS
from marketlens.session import Staged, work_dir
from marketlens.sources.bars import latest_bars
from marketlens.sources.storage import path_exists, read_saved, save_table
from marketlens.sources.tables import read_table
from marketlens.sources.wide_csv import (
    non_empty_dates,
    prices_normalize,
    prices_wide_to_long,
    wide_cells,
    wide_lines,
    write_wide_csv,
)

log = logging.getLogger(__name__)

PARQUET_NAME = "prices_daily.parquet"
CSV_NAME = "prices_daily.csv"


@dataclass
class PriceBuild:
    """Result of a processed-price build: the saved table read back, and each report's row count.

    The reports themselves are tables at :func:`report_path`.
    """

    table: DataFrame
    path: str
    reused: bool
    reports: dict[str, int] = field(default_factory=dict)


def _saved(spark: SparkSession, out_dir: str) -> tuple[str, str] | None:
    """Path and format of the saved table: Parquet if there is one, else CSV."""
    for name, fmt in ((PARQUET_NAME, "parquet"), (CSV_NAME, "csv")):
        path = f"{out_dir.rstrip('/')}/{name}"
        if path_exists(spark, path):
            return path, fmt
    return None


def load_processed_prices(spark: SparkSession, out_dir: str, build=None,
                          build_if_missing: bool = True) -> DataFrame:
    """The saved Parquet table, else the saved CSV table, else ``build()``, else an error.

    ``build`` is a no-argument callable returning the built table (for example
    ``lambda: build_from_exports(...).table``).
    """
    found = _saved(spark, out_dir)
    if found:
        path, fmt = found
        return read_saved(spark, path, fmt)
    if build_if_missing and build is not None:
        log.info("processed prices not found under %s; building them", out_dir)
        return build()
    raise FileNotFoundError(f"processed prices not found under {out_dir}")


def report_path(out_dir: str, name: str) -> str:
    """Where a build saves its report ``name``, beside the prices."""
    return f"{out_dir.rstrip('/')}/reports/{name}"


def _finish_build(spark: SparkSession, table: DataFrame, out_dir: str, run_checks: bool,
                  fmt: str, reports: dict[str, int]) -> PriceBuild:
    name = PARQUET_NAME if fmt == "parquet" else CSV_NAME
    path = f"{out_dir.rstrip('/')}/{name}"
    save_table(table.select(*PROCESSED_PRICE_COLUMNS), path, fmt)
    saved = read_saved(spark, path, fmt)
    older = f"{out_dir.rstrip('/')}/{PARQUET_NAME}"
    if fmt == "csv" and path_exists(spark, older):
        save_table(saved, older)  # it is the one that is loaded first
    if run_checks:
        reports["missing_values"] = save_report(missing_values(saved), report_path(out_dir, "missing_values"))
        reports["calendar_gaps"] = save_report(calendar_gaps(saved, 5), report_path(out_dir, "calendar_gaps"))
    return PriceBuild(saved, path, reused=False, reports=reports)


def checked_export_rows(exports: DataFrame) -> Staged:
    """Typed price rows of the download files, staged so that the files are parsed once.

    A ``(date, ticker)`` that occurs twice fails the job.
    """
    staged = Staged(prices_normalize(prices_wide_to_long(exports, keep_empty_lines=False)), "price_rows")
    try:
        dups = duplicate_keys(staged.df, keys=("date", "ticker"))
        n_dups = dups.agg(F.sum("n_extra")).first()[0] or 0
        if n_dups:
            some = ", ".join(f"{r.ticker} on {r.date}" for r in dups.orderBy("ticker", "date").limit(5).collect())
            raise ValueError(f"{n_dups} duplicated bars, such as {some}")
    except Exception:
        staged.release()
        raise
    return staged


def build_from_exports(spark: SparkSession, exports: DataFrame, out_dir: str,
                       force_rebuild: bool = False, run_checks: bool = True,
                       fmt: str = "parquet") -> PriceBuild:
    """Build the processed table from wide download lines, or reuse a saved one.

    A repeated ``(date, ticker)`` fails the job before anything is written; so
    does a file without its two header lines or without a required field.  A
    forced rebuild rereads the files.
    """
    if not force_rebuild:
        found = _saved(spark, out_dir)
        if found:
            return PriceBuild(read_saved(spark, found[0], found[1]), found[0], reused=True)
    staged = checked_export_rows(exports)
    try:
        table = add_return_features(staged.df.drop("export_id"))
        return _finish_build(spark, table, out_dir, run_checks, fmt, {"duplicate_keys": 0})
    finally:
        staged.release()


def build_from_bars(spark: SparkSession, bars: DataFrame, out_dir: str,
                    force_rebuild: bool = False, run_checks: bool = True,
                    fmt: str = "parquet") -> PriceBuild:
    """Build the processed table from the long bar feed, or reuse a saved one.

    Keys delivered more than once are reported first, then resolved to their
    latest version; superseded versions and redeliveries leave no trace.
    """
    if not force_rebuild:
        found = _saved(spark, out_dir)
        if found:
            return PriceBuild(read_saved(spark, found[0], found[1]), found[0], reused=True)
    reports = {"duplicate_keys": save_report(duplicate_keys(bars), report_path(out_dir, "duplicate_keys"))}
    table = add_return_features(latest_bars(bars).drop("ingested_at"))
    return _finish_build(spark, table, out_dir, run_checks, fmt, reports)


# --- jobs over the landed tables ---------------------------------------------

def processed_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     force_rebuild: bool = False) -> DataFrame:
    """Processed prices built from the wide download files, saved and read back.

    A table already saved in ``out_dir`` is reused unless ``force_rebuild``.
    """
    exports = read_table(spark, data_dir, "bar_exports")
    return build_from_exports(spark, exports, out_dir or work_dir(spark, "processed_prices"),
                              force_rebuild=force_rebuild).table


def processed_prices_long(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          force_rebuild: bool = False) -> DataFrame:
    """Processed prices built from the long bar feed; saved and reused like the others."""
    bars = read_table(spark, data_dir, "daily_bars")
    return build_from_bars(spark, bars, out_dir or work_dir(spark, "processed_prices_long"),
                           force_rebuild=force_rebuild).table


def processed_prices_write(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Save the processed prices as ``fmt`` (parquet or csv) and return them read back."""
    exports = read_table(spark, data_dir, "bar_exports")
    return build_from_exports(spark, exports, work_dir(spark, "processed_prices_write"),
                              force_rebuild=True, fmt=fmt, run_checks=False).table


def processed_prices_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          build_if_missing: bool = True) -> DataFrame:
    """Load saved processed prices from ``out_dir``, building them when none are saved."""
    out_dir = out_dir or work_dir(spark, "processed_prices_load")
    exports = read_table(spark, data_dir, "bar_exports")
    return load_processed_prices(
        spark, out_dir,
        build=lambda: build_from_exports(spark, exports, out_dir, force_rebuild=True).table,
        build_if_missing=build_if_missing)


def wide_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell of the wide download files."""
    return wide_cells(read_table(spark, data_dir, "bar_exports"))


def drop_empty_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download dates with at least one value, per file."""
    return non_empty_dates(read_table(spark, data_dir, "bar_exports"))


def prices_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long rows of the download files, one per file, line and symbol."""
    return prices_normalize(prices_wide_to_long(read_table(spark, data_dir, "bar_exports")))


def wide_csv_write(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the curated funds' resolved bars as one wide CSV file; return its lines."""
    lines = wide_lines(resolved_bars(spark, data_dir), CURATED_FUNDS)
    write_wide_csv(lines, out_path or work_dir(spark, "wide_csv_write"))
    return lines


def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars on which the download files and the vendor feed disagree about adjusted close or volume."""
    files = checked_export_rows(read_table(spark, data_dir, "bar_exports")).df
    return source_differences(resolved_bars(spark, data_dir), files)


def qc_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the bar feed delivered more than once."""
    return duplicate_keys(read_table(spark, data_dir, "daily_bars"))


def processed_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table computed from the bar feed, without saving it."""
    table = add_return_features(resolved_bars(spark, data_dir).drop("ingested_at"))
    return table.select(*PROCESSED_PRICE_COLUMNS)


def qc_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the processed table."""
    return missing_values(processed_from_bars(spark, data_dir))


def qc_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose largest calendar gap exceeds five days."""
    return calendar_gaps(read_table(spark, data_dir, "daily_bars"), 5)


def price_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: span, bars, delivered rows, empty bars and restated dates."""
    return coverage_summary(read_table(spark, data_dir, "daily_bars"))


def bar_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars delivered in more than one version."""
    return restatements(read_table(spark, data_dir, "daily_bars"))


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_daily_returns(add_price_helpers(resolved_bars(spark, data_dir)))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of each ticker's daily returns."""
    return histogram_of(_returns(spark, data_dir), bins=50)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/5/50/95/99% quantiles of each ticker's daily returns."""
    return return_quantiles(_returns(spark, data_dir))
