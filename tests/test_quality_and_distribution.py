"""Quality reports and return distributions on hand-built bars."""

import datetime as dt

from helpers import bars_df
from marketlens.operators.distribution import return_histogram, return_quantiles
from marketlens.operators.quality import calendar_gaps, duplicate_keys, missing_values, restatements
from marketlens.schemas import DAILY_BARS


def test_duplicate_rows_beyond_the_first(spark):
    d, t = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 22)
    rows = [("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, t)] * 3 + [("B", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, t)]
    out = duplicate_keys(spark.createDataFrame(rows, DAILY_BARS)).collect()
    assert [(r.ticker, r.n_rows, r.n_extra, r.n_versions) for r in out] == [("A", 3, 2, 1)]


def test_only_gaps_above_the_threshold(spark):
    a = bars_df(spark, {"A": [1.0, 1.0]}, step_days=5)
    b = bars_df(spark, {"B": [1.0, 1.0]}, step_days=6)
    single = bars_df(spark, {"C": [1.0]})
    out = calendar_gaps(a.unionByName(b).unionByName(single), 5).collect()
    assert [(r.ticker, r.max_gap_days) for r in out] == [("B", 6)]


def test_missing_values_count_nan_and_skip_clean_columns(spark):
    df = spark.createDataFrame([(1.0, float("nan"), "x"), (None, 2.0, "y")], "a double, b double, c string")
    out = {r.column_name: r.n_missing for r in missing_values(df).collect()}
    assert out == {"a": 1, "b": 1}


def test_restatement_changes_treat_null_and_nan_as_values(spark):
    d = dt.date(2024, 1, 2)
    t1, t2 = dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 1, 5, 22)
    nan = float("nan")
    rows = [("A", d, 1.0, 1.0, 1.0, nan, 1.0, None, t1), ("A", d, 1.0, 1.0, 1.0, nan, 1.0, 5.0, t2),
            ("B", d, 1.0, 1.0, 1.0, None, 1.0, None, t1), ("B", d, 1.0, 1.0, 1.0, nan, 1.0, None, t2)]
    out = {r.ticker: (r.close_changed, r.volume_changed) for r in restatements(spark.createDataFrame(rows, DAILY_BARS)).collect()}
    assert out == {"A": (False, True), "B": (True, False)}


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([("A", 0.0), ("A", 1.0), ("A", 2.0)], "ticker string, ret_1d double")
    out = sorted((r.bin, r.n) for r in return_histogram(df, bins=2).collect())
    assert out == [(1, 1), (2, 2)]


def test_histogram_of_a_constant_series_is_widened(spark):
    df = spark.createDataFrame([("A", 0.3)] * 4, "ticker string, ret_1d double")
    (row,) = return_histogram(df, bins=50).collect()
    assert row.n == 4 and row.bin_low <= 0.3 < row.bin_high


def test_quantiles_are_data_values_within_rank_error(spark):
    values = [float((i * 37) % 1001) for i in range(1001)]
    df = spark.createDataFrame([("A", v) for v in values], "ticker string, ret_1d double")
    (row,) = return_quantiles(df).collect()
    ordered = sorted(values)
    assert row.n == 1001
    for f, v in ((0.01, row.q01), (0.05, row.q05), (0.5, row.q50), (0.95, row.q95), (0.99, row.q99)):
        assert v in values
        rank = ordered.index(v)
        assert abs(rank - f * 1001) <= 0.01 * 1001 + 1


def test_universe_scan_bounds_and_exact_symbols(spark):
    import datetime as dt

    from helpers import bars_df
    from marketlens.sources.bars import price_universe_scan

    bars = bars_df(spark, {"AAA": [1.0, 2.0, 3.0, 4.0], "AAA ": [5.0] * 4, "aaa": [6.0] * 4})
    listed = price_universe_scan(bars, ["AAA"], start="2024-01-02", end="2024-01-04")
    assert sorted((r.ticker, r.date) for r in listed.collect()) == [
        ("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3))]
    table = spark.createDataFrame([("AAA ",), ("AAA ",)], "ticker string")
    open_end = price_universe_scan(bars, table, start="2024-01-03")
    assert sorted((r.ticker, r.date.day) for r in open_end.collect()) == [("AAA ", 3), ("AAA ", 4)]
