"""Trading-day panel, source comparison, return model, backtest and event study on hand-worked rows."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import DAY0, bars_df
from marketlens.operators.calendar import on_trading_days
from marketlens.operators.indicators import add_technical_features
from marketlens.operators.quality import source_differences
from marketlens.operators.regression import fit_least_squares
from marketlens.operators.sentiment import landed_model, model_scores
from marketlens.plans.research import MODEL_FEATURES, backtest, event_study, fit_forward_returns, monthly_positions
from marketlens.schemas import FEATURE_COLUMNS
from marketlens.sources.bars import latest_bars
from marketlens.sources.tables import read_table


def day(n):
    return DAY0 + dt.timedelta(days=n)


def exchange(spark, tickers, days):
    instruments = spark.createDataFrame([(t, "X") for t in tickers] + [("NONE", "Y")], "ticker string, exchange string")
    return instruments, spark.createDataFrame([("X", day(n)) for n in days], "exchange string, date date")


def test_skipped_days_hold_their_place(spark):
    feed = bars_df(spark, {"A": [10.0, 11.0, 12.0, None, 15.0, 16.0], "NONE": [1.0], "B": [5.0]})
    # The feed lacks day 2; day 5 is no trading day; days 6 and 7 lie after the last bar.
    rows = on_trading_days(feed.where(f"date <> '{day(2)}'"), *exchange(spark, ["A", "B"], [0, 1, 2, 3, 4, 6, 7]))
    got = {(r.ticker, (r.date - DAY0).days): (r.has_bar, r.adj_close, r.ret_1d) for r in add_technical_features(rows).collect()}
    assert got == {("A", 0): (True, 10.0, None), ("A", 1): (True, 11.0, pytest.approx(0.1)), ("A", 2): (False, None, 0.0),
                   ("A", 3): (True, None, 0.0), ("A", 4): (True, 15.0, pytest.approx(15 / 11 - 1)), ("B", 0): (True, 5.0, None)}


def test_panel_of_a_ticker_without_gaps_equals_its_features(spark):
    rng = random.Random(3)
    feed = bars_df(spark, {"A": [rng.uniform(9, 11) for _ in range(230)]}, {"A": [rng.uniform(1, 9) for _ in range(230)]})
    feed = feed.unionByName(feed.limit(5))
    panel = add_technical_features(on_trading_days(feed, *exchange(spark, ["A"], range(-5, 300))))
    plain = add_technical_features(latest_bars(feed).drop("ingested_at"))
    assert panel.select(*FEATURE_COLUMNS).orderBy("date").collect() == plain.orderBy("date").collect()


def test_each_kind_of_difference_between_two_sources(spark):
    rows = lambda values: spark.createDataFrame(values, "ticker string, date date, adj_close double, volume double")
    feed = rows([("A", day(0), 1.0, 5.0), ("A", day(1), 1.0, 5.0), ("A", day(2), None, 5.0), ("A", day(3), None, None),
                 ("A", day(4), 7.0, 5.0), ("A", day(5), None, None), ("ONLY", day(0), 1.0, 1.0)])
    files = rows([("A", day(0), 1.0, 5.0), ("A", day(1), 1.5, 5.0), ("A", day(2), 3.0, 5.0), ("A", day(3), None, None),
                  ("A", day(6), 7.0, None), ("OTHER", day(0), 1.0, 1.0)])
    assert sorted(map(tuple, source_differences(feed, files).collect())) == [
        ("A", day(1), True, True, 1.0, 1.5, 5.0, 5.0), ("A", day(2), True, True, None, 3.0, 5.0, 5.0),
        ("A", day(4), True, False, 7.0, None, 5.0, None), ("A", day(6), False, True, None, 7.0, None, None)]
    assert source_differences(feed, feed).count() == 0


def test_least_squares_equals_the_exact_solution(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(1e6, 1, 400), rng.normal(0, 1e-3, 400), np.full(400, 7.0)])
    y = x[:, :2] @ [2.0, -300.0] + 5 + rng.normal(0, 0.1, 400)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])] + [(None, 1.0, 7.0, 1e9)], "a double, b double, c double, y double")
    model = fit_least_squares(rows.repartition(7), ["a", "b", "c"], "y")
    exact = np.linalg.lstsq(np.column_stack([x[:, :2] - x[:, :2].mean(0), np.ones(400)]), y, rcond=None)[0]
    assert model.n_rows == 400 and model.coefficients["c"] == 0
    assert [model.coefficients["a"], model.coefficients["b"]] == pytest.approx(exact[:2].tolist(), rel=1e-7)
    assert fit_least_squares(rows.limit(0), ["a", "b"], "y").intercept is None


def test_later_bars_do_not_move_the_coefficients(spark):
    rng = random.Random(5)
    rows = [("A", day(n), day(n + 5), rng.random(), *[rng.random() for _ in MODEL_FEATURES]) for n in range(60)]
    table = spark.createDataFrame(rows, f"ticker string, date date, label_date date, ret_fwd_5d double, {', '.join(f'{f} double' for f in MODEL_FEATURES)}")
    split = str(day(40))
    model, predicted = fit_forward_returns(table, split)
    assert model.n_rows == 35 and predicted.count() == 20
    assert fit_forward_returns(table.where(f"label_date < '{split}' OR date > '{day(50)}'"), split)[0].coefficients == pytest.approx(model.coefficients)


def test_backtest_of_two_tickers(spark):
    rows = [(day(0), 1, 0.10, 0), (day(0), 1, 0.30, -1), (day(1), 1, -0.5, 2), (day(1), 0, 0.1, 5), (day(2), 0, 0.2, 0), (day(3), 1, None, 0)]
    got = backtest(spark.createDataFrame(rows, "date date, trend_20_50_up int, ret_fwd_1d double, net_sentiment long")).orderBy("date").collect()
    assert [r.n_held for r in got] == [1, 1, 0]
    assert [x for r in got for x in (r.ret, r.growth, r.drawdown, r.market_growth)] == pytest.approx(
        [0.1, 1.1, 0, 1.2, -0.5, 0.55, -0.5, 1.2 * 0.8, 0, 0.55, -0.5, 1.2 * 0.8 * 1.2])


def test_news_goes_to_the_next_bar(spark):
    bars = spark.createDataFrame([("A", day(n), 0.1 * n) for n in (0, 1, 2, 9)] + [("B", day(n), 0.0) for n in (0, 1, 2, 9)], "ticker string, date date, ret_1d double")
    # Day 3 is more than five days before the next bar; those of day 4 to 9 reach it.
    daily = spark.createDataFrame([("A", day(1), 2), ("A", day(3), -9), ("A", day(4), -3), ("A", day(9), 1), ("B", day(12), 1)], "ticker string, date date, finbert_label_sum long")
    got = {(r.direction, r.offset): r for r in event_study(bars, daily).collect()}
    assert len(got) == 22
    assert {k: r.mean_abnormal for k, r in got.items() if r.n_events} == {
        ("positive", -1): 0.0, ("positive", 0): pytest.approx(0.05), ("positive", 1): pytest.approx(0.1), ("positive", 2): pytest.approx(0.45),
        ("negative", -3): 0.0, ("negative", -2): pytest.approx(0.05), ("negative", -1): pytest.approx(0.1), ("negative", 0): pytest.approx(0.45)}
    assert got["positive", 5].cum_abnormal == pytest.approx(0.6) and got["positive", 0].t_stat is None


def test_the_label_map_names_the_outputs(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "sentiment_model_files")
    texts = spark.createDataFrame([Row(title="Shares fall after the report", desc="a weak outlook"), Row(title=None, desc=" \n"), Row(title="1234", desc=None)])

    def scores(config):
        changed = spark.createDataFrame([(r.file, json.dumps(config).encode() if config and r.file == "config.json" else bytes(r.content)) for r in files.collect()], files.schema)
        factory, labels = landed_model(changed)
        return [(r.finbert_positive, r.finbert_negative, r.finbert_neutral) for r in model_scores(texts, factory, labels).collect()]

    given = scores(None)
    labels = json.loads(next(bytes(r.content) for r in files.collect() if r.file == "config.json"))["id2label"]
    turned = {"0": labels["1"], "1": labels["2"], "2": labels["0"]}
    assert given[1] == (0.0, 0.0, 1.0) and all(sum(row) == pytest.approx(1) for row in given)
    # The same outputs under other names: each score goes where its name says.
    by_name = lambda row: dict(zip(("positive", "negative", "neutral"), row))
    for row, other in zip(given[::2], scores({"id2label": turned})[::2]):
        assert {turned[i]: by_name(row)[labels[i]] for i in labels} == by_name(other)
    with pytest.raises(ValueError, match="neutral"):
        scores({"id2label": {"0": "positive", "1": "negative", "2": "other"}})


def test_positions_are_sized_by_risk_and_drift_with_prices(spark):
    jan, feb, mar = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)
    rows = [("A", jan, 10.0, 1, 0.1), ("B", jan, 20.0, 1, 0.3), ("DOWN", jan, 5.0, 0, 0.1), ("EARLY", dt.date(2024, 1, 26), 5.0, 1, 0.1), ("CALM", jan, 5.0, 1, 0.0),
            # A doubles and then has a bar without a price; B does not trade in February.
            ("A", dt.date(2024, 2, 27), 20.0, 1, 0.1), ("A", feb, None, 1, 0.1), ("EARLY", dt.date(2024, 2, 25), 6.0, 1, 0.2),
            ("EDGE", dt.date(2024, 2, 25), 1.0, 1, 0.2), ("A", mar, 20.0, 0, 0.1)]
    bars = spark.createDataFrame(rows, "ticker string, date date, adj_close double, trend_20_50_up int, vol_20d double")
    got = {(r.month_end, r.ticker): (r.target_weight, r.drifted_weight) for r in monthly_positions(bars).collect()}
    near = lambda *pair: tuple(map(pytest.approx, pair))
    assert got == {(jan, "A"): near(0.75, 0), (jan, "B"): near(0.25, 0), (feb, "A"): near(0, 6 / 7), (feb, "B"): near(0, 1 / 7),
                   (feb, "EARLY"): near(0.5, 0), (feb, "EDGE"): near(0.5, 0), (mar, "EARLY"): near(0, 0.5), (mar, "EDGE"): near(0, 0.5)}
    before_march = monthly_positions(bars.where(F.col("date") <= feb)).collect()
    assert {(r.month_end, r.ticker): (r.target_weight, r.drifted_weight) for r in before_march} == {k: v for k, v in got.items() if k[0] <= feb}
