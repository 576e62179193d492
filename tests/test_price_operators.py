"""Hand-worked cases for returns, labels and indicators."""

import math

import pytest

from helpers import bars_df, col
from marketlens.operators.indicators import add_technical_features
from marketlens.operators.returns import add_return_features, cumulative_growth
from marketlens.sources.bars import latest_bars


def feats(spark, series, volumes=None):
    return add_technical_features(latest_bars(bars_df(spark, series, volumes)).drop("ingested_at"))


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, rel_tol=1e-12, abs_tol=1e-12), (values, expected)


def test_simple_returns(spark):
    approx(col(feats(spark, {"A": [100.0, 110.0, 99.0]}), "ret_1d"), [None, 0.1, -0.1])


def test_missing_price_is_filled_for_simple_but_not_log_returns(spark):
    f = feats(spark, {"A": [1.0, None, 2.0]})
    approx(col(f, "ret_1d"), [None, 0.0, 1.0])
    assert col(f, "log_ret_1d") == [None, None, None]


def test_zero_and_negative_prices_give_null(spark):
    f = feats(spark, {"A": [1.0, 0.0, 2.0, -1.0]})
    approx(col(f, "ret_1d"), [None, -1.0, None, -1.5])
    assert col(f, "log_ret_1d") == [None, None, None, None]


def test_five_row_label_only_where_five_rows_follow(spark):
    f = feats(spark, {"A": [float(i) for i in range(1, 7)], "B": [float(i) for i in range(10, 16)]})
    for t, first in (("A", 6.0 / 1.0 - 1), ("B", 15.0 / 10.0 - 1)):
        vals = col(f.where(f.ticker == t), "ret_fwd_5d")
        approx(vals, [first, None, None, None, None, None])


def test_next_row_label(spark):
    f = feats(spark, {"A": [100.0, 110.0, 99.0]})
    approx(col(f, "ret_fwd_1d"), [0.1, -0.1, None])


def test_volatility_needs_a_full_window(spark):
    prices = [100.0 * (1.01 ** i) * (1 if i % 2 else 0.99) for i in range(21)]
    vals = col(feats(spark, {"A": prices}), "vol_20d")
    assert all(v is None for v in vals[:20]) and vals[20] is not None
    logs = [math.log(prices[i] / prices[i - 1]) for i in range(1, 21)]
    mean = sum(logs) / 20
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / 19)
    assert math.isclose(vals[20], sd * math.sqrt(252), rel_tol=1e-9)


def test_moving_average_and_trend(spark):
    f = feats(spark, {"A": [float(i) for i in range(1, 51)]})
    sma10 = col(f, "sma_10")
    assert sma10[:9] == [None] * 9 and sma10[9] == 5.5
    trend = col(f, "trend_20_50_up")
    assert trend[:49] == [0] * 49 and trend[49] == 1


def test_drawdown_needs_twenty_prices(spark):
    vals = col(feats(spark, {"A": [100.0] * 19 + [80.0]}), "dd_60d")
    assert vals[:19] == [None] * 19
    approx(vals[19:], [-0.2])


def test_constant_volume(spark):
    f = feats(spark, {"A": [10.0] * 25}, {"A": [500.0] * 25})
    ma = col(f, "vol_ma_20")
    assert ma[:4] == [None] * 4 and all(v == 500.0 for v in ma[4:])
    assert all(v is None for v in col(f, "vol_z_20"))


def test_flat_channel_sets_both_flags(spark):
    f = feats(spark, {"A": [7.0] * 20})
    assert col(f, "breakout_20d_high")[19] == 1 and col(f, "breakdown_20d_low")[19] == 1
    assert col(f, "dist_to_20d_high")[19] == 0.0 and col(f, "dist_to_20d_low")[19] == 0.0
    assert col(f, "breakout_20d_high")[18] == 0


def test_momentum(spark):
    f = feats(spark, {"A": [float(i) for i in range(1, 8)]})
    approx(col(f, "mom_5"), [None] * 5 + [6.0 / 1.0 - 1, 7.0 / 2.0 - 1])


def test_latest_version_wins_and_nan_reads_null(spark):
    import datetime as dt

    from marketlens.schemas import DAILY_BARS
    d = dt.date(2024, 1, 2)
    t1, t2 = dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 1, 9, 22)
    rows = [("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, t1), ("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, t1),
            ("A", d, 2.0, 2.0, 2.0, float("nan"), 2.0, 6.0, t2)]
    out = latest_bars(spark.createDataFrame(rows, DAILY_BARS)).collect()
    assert len(out) == 1 and out[0].open == 2.0 and out[0].close is None and out[0].ingested_at == t2


def test_tickers_are_independent_and_order_free(spark):
    a = feats(spark, {"A": [float(i % 7 + 1) for i in range(80)]})
    ab = feats(spark, {"A": [float(i % 7 + 1) for i in range(80)], "B": [5.0] * 80})
    shuffled = ab.repartition(13)
    rows_a = a.orderBy("date").collect()
    rows_ab = shuffled.where("ticker = 'A'").orderBy("date").collect()
    assert rows_a == rows_ab


def test_processed_columns_in_order(spark):
    out = add_return_features(latest_bars(bars_df(spark, {"A": [1.0, 2.0]})).drop("ingested_at"))
    assert out.columns[:8] == ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
    assert out.columns[8:] == ["ret_1d", "log_ret_1d", "ret_fwd_1d", "ret_fwd_5d", "vol_20d"]


def test_cumulative_growth_on_common_dates(spark):
    b = latest_bars(bars_df(spark, {"A": [1.0, 2.0, 4.0], "B": [1.0, None, 3.0]}))
    from marketlens.operators.returns import add_daily_returns, add_price_helpers
    r = add_daily_returns(add_price_helpers(b))
    g = cumulative_growth(r, ["A", "B"])
    rows = {(x.ticker, x.date.day): x.growth for x in g.collect()}
    assert rows == pytest.approx({("A", 2): 2.0, ("A", 3): 4.0, ("B", 2): 1.0, ("B", 3): 3.0})
