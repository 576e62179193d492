"""Approximate queries stay within their allowed error on the landed tables."""

import bisect

from pyspark.sql import functions as F

from marketlens.functions.columns import utc_day
from marketlens.plans.news import approx_distinct_links, _articles
from marketlens.plans.prices import _returns, approx_return_quantiles


def test_distinct_links_per_query_and_month(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = {(r.query, r.month): r.approx_links for r in approx_distinct_links(spark, d).collect()}
    exact_df = (_articles(spark, d, dedupe=False).where(F.col("link").isNotNull())
                .groupBy("query", F.trunc(utc_day("requested_at"), "month").alias("month"))
                .agg(F.countDistinct("link").alias("n")))
    exact = {(r.query, r.month): r.n for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_return_quantiles_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    rets = _returns(spark, d).where(F.col("ret_1d").isNotNull()).select("ticker", "ret_1d")
    by_ticker = {}
    for r in rets.collect():
        by_ticker.setdefault(r.ticker, []).append(r.ret_1d)
    for row in approx_return_quantiles(spark, d).collect():
        values = sorted(by_ticker[row.ticker])
        n = len(values)
        assert row.n == n
        for f, v in ((0.01, row.q01), (0.05, row.q05), (0.5, row.q50), (0.95, row.q95), (0.99, row.q99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            assert lo <= hi, "returned value is not one of the ticker's returns"
            target = f * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi
