"""Physical plans: one exchange per key, pushed filters, no Python on the price path."""

import datetime as dt
import re

from marketlens.plans.bars import technical_features, ticker_series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_panel_shuffles_twice_and_stays_in_the_jvm(spark, data_root):
    plan = _plan(technical_features(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(ticker#" in plan and "partial_max_by" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ticker_filter_reaches_the_scan(spark, data_root):
    plan = _plan(ticker_series(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,NQX)]" in plan


def _exchange_inputs(df) -> list[str]:
    spark = df.sparkSession
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return [b for b in text.split("\n\n") if re.match(r"^\(\d+\) Exchange", b.strip())]


def test_raw_response_bodies_are_never_shuffled(spark, data_root):
    from marketlens.plans.news import news_articles, news_fetch_summary, news_response_errors

    d = f"{data_root}/sf0.001"
    for job in (news_articles, news_fetch_summary, news_response_errors):
        blocks = _exchange_inputs(job(spark, d))
        assert blocks and not any("body#" in b for b in blocks), job.__name__


def test_slice_filters_tickers_before_the_first_shuffle(spark, data_root):
    from marketlens.plans.bars import features_window_slice

    plan = _plan(features_window_slice(spark, f"{data_root}/sf0.001"))
    first_exchange = plan.rindex("Exchange hashpartitioning(ticker#")
    assert plan.index("LeftSemi") > first_exchange


def test_the_search_plan_is_broadcast_however_small_the_articles_seem(spark):
    from marketlens.operators.news import union_dedup

    searches = spark.range(2000).selectExpr("concat('T', id) AS ticker", "'q' AS query", "1 AS query_pos", "'etf' AS query_type")
    articles = spark.range(1).selectExpr("'q' AS query", "'u' AS link", "current_timestamp() AS requested_at", "id AS request_id", "0 AS article_pos")
    plan = _plan(union_dedup(articles, searches))
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_trading_days_of_many_tickers_are_unfolded_in_several_tasks(spark):
    from helpers import DAY0, bars_df
    from marketlens.operators.calendar import on_trading_days

    tickers = [f"T{i}" for i in range(250)]
    instruments = spark.createDataFrame([(t, "X") for t in tickers], "ticker string, exchange string")
    calendar = spark.createDataFrame([("X", DAY0 + dt.timedelta(days=n)) for n in range(3)], "exchange string, date date")
    rows = on_trading_days(bars_df(spark, {t: [1.0, 2.0] for t in tickers}), instruments, calendar)
    assert re.search(r"hashpartitioning\(ticker#\d+, 3\), REPARTITION_BY_NUM", _plan(rows))
    assert rows.count() == 500
