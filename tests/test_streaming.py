"""Maintained tables: upsert order independence, stream restarts, corrections and late rows."""

import datetime as dt
import json

from helpers import bars_df, responses_df
from marketlens.schemas import DAILY_BARS, INSTRUMENTS, SEARCH_PHRASES
from marketlens.streaming.bars import BarTable, stream_bar_returns
from marketlens.streaming.news import article_log, compact_news, stream_news
from marketlens.operators.news import query_plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    d = dt.date(2024, 1, 2)
    t1, t2 = dt.datetime(2024, 1, 2, 22), dt.datetime(2024, 1, 9, 22)
    old = spark.createDataFrame([("A", d, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, t1),
                                 ("B", d, 5.0, 5.0, 5.0, float("nan"), 5.0, 5.0, t1)], DAILY_BARS)
    new = spark.createDataFrame([("A", d, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, t2)], DAILY_BARS)
    forward, backward = BarTable(spark, f"{scratch}/f"), BarTable(spark, f"{scratch}/b")
    forward.upsert(old)
    forward.upsert(new)
    backward.upsert(new)
    backward.upsert(old)
    backward.upsert(new)
    a, b = forward.read(), backward.read()
    assert _rows(a.fillna(-1.0)) == _rows(b.fillna(-1.0))
    rows = {r.ticker: r for r in a.collect()}
    assert rows["A"].close == 2.0 and rows["B"].close != rows["B"].close


def test_an_upsert_writes_only_the_buckets_it_touches(spark, scratch):
    from marketlens.sources.storage import list_dirs

    table = BarTable(spark, scratch)
    tickers = [f"T{i}" for i in range(200)]
    table.upsert(bars_df(spark, {t: [1.0, 2.0] for t in tickers}))
    change = bars_df(spark, {"T7": [None, None, 3.0]}).where("adj_close IS NOT NULL")
    assert len(list_dirs(spark, table.path(1))) > 50
    version = table.upsert(change)
    assert [f"bucket={b}" for b in table.touched(change)] == list_dirs(spark, table.path(version))
    assert table.read().count() == 401 and table.read(before=version).count() == 400


def _land(df, folder, name):
    """Land ``df`` as the single file ``<folder>/<name>.parquet``."""
    import glob
    import os
    import shutil
    import tempfile

    staging = tempfile.mkdtemp(prefix="landing-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    (part,) = glob.glob(f"{staging}/out/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_stream_applies_corrections_and_late_bars_and_survives_restart(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    base = bars_df(spark, {"A": [10.0, 11.0, 12.0, 13.0]})
    _land(base.where("date <> DATE '2024-01-03'"), landing, "batch1")
    first = stream_bar_returns(spark, landing, state, file_glob="*.parquet", files_per_batch=1)
    assert first.count() == 3
    # A late bar and a restatement arrive in later files.
    late = base.where("date = DATE '2024-01-03'")
    fix = spark.createDataFrame([("A", dt.date(2024, 1, 1), 8.0, 8.0, 8.0, 8.0, 8.0, 1.0,
                                  dt.datetime(2024, 2, 1))], DAILY_BARS)
    _land(late, landing, "batch2")
    _land(fix, landing, "batch3")
    out = stream_bar_returns(spark, landing, state, file_glob="*.parquet", files_per_batch=1)
    got = {r.date.day: (r.adj_close, r.ret_1d) for r in out.collect()}
    assert got[1] == (8.0, None)
    assert abs(got[2][1] - (11.0 / 8.0 - 1)) < 1e-12
    assert abs(got[3][1] - (12.0 / 11.0 - 1)) < 1e-12
    assert abs(got[4][1] - (13.0 / 12.0 - 1)) < 1e-12
    again = stream_bar_returns(spark, landing, state, file_glob="*.parquet", files_per_batch=1)
    assert _rows(again) == _rows(out)


def test_news_stream_replaces_survivor_with_an_earlier_ranked_arrival(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    fd = dt.date(2024, 1, 1)

    def body(title, url, when):
        # Made-up search response.
        return json.dumps({"status": "ok", "articles": [
            {"source": {"name": "W"}, "title": title, "description": "", "url": url, "publishedAt": when}]})

    inst = spark.createDataFrame([("AAA", "n", "etf", "X", 1, dt.date(2020, 1, 1), None)], INSTRUMENTS)
    ph = spark.createDataFrame([("AAA", 1, "Q1", "etf"), ("AAA", 2, "Q2", "etf")], SEARCH_PHRASES)
    plan = query_plan(inst, ph)
    r2 = responses_df(spark, [(2, "Q2", dt.datetime(2024, 1, 5), fd, body("later soar", "L", "2024-01-03T00:00:00Z"))])
    r1 = responses_df(spark, [(1, "Q1", dt.datetime(2024, 1, 6), fd, body("first slide", "L", "2024-01-02T00:00:00Z"))])
    _land(r2, landing, "b1")
    _land(r1, landing, "b2")
    _land(r2, landing, "b3")
    arts, daily = stream_news(spark, landing, state, plan, ["soar", "slide"], ["soar"], ["slide"],
                              files_per_batch=1)
    (a,) = arts.collect()
    assert (a.title, a.query) == ("first slide", "Q1")
    (d,) = daily.collect()
    assert (d.date, d.finbert_label_sum, d.n_articles) == (dt.date(2024, 1, 2), -1, 1)

    # Compacted, the table reads the same, also with a later change.
    compact_news(spark, state)
    assert article_log(spark, state).read().collect() == [a]
    r0 = responses_df(spark, [(0, "Q1", dt.datetime(2024, 1, 1), fd, body("before all", "L", "2024-01-02T00:00:00Z"))])
    _land(r0, landing, "b4")
    arts, _ = stream_news(spark, landing, state, plan, ["soar", "slide"], ["soar"], ["slide"], files_per_batch=1)
    assert [r.title for r in arts.collect()] == ["before all"]


def _land_in_arrival_order(spark, df, ts_col, folder, parts=3):
    """Land ``df`` as ``parts`` files, split at quantiles of its arrival time."""
    from pyspark.sql import functions as F

    bounds = df.select(F.unix_micros(ts_col).alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        t = F.unix_micros(ts_col)
        if edges[i] is not None:
            cond = cond & (t > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (t <= edges[i + 1])
        _land(df.where(cond), folder, f"part{i}")


def test_streamed_returns_equal_the_batch_job(spark, data_root, scratch):
    from marketlens.plans.bars import daily_returns
    from marketlens.sources.tables import read_table

    d = f"{data_root}/odd"
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land_in_arrival_order(spark, read_table(spark, d, "daily_bars"), "ingested_at", landing)
    streamed = stream_bar_returns(spark, landing, state, files_per_batch=1)
    batch = daily_returns(spark, d)
    got = {(r.ticker, r.date): (r.ret_1d, r.log_ret_1d) for r in streamed.collect()}
    want = {(r.ticker, r.date): (r.ret_1d, r.log_ret_1d) for r in batch.collect()}
    assert got == want


def test_streamed_articles_and_totals_equal_the_batch_jobs(spark, data_root, scratch):
    from marketlens.operators.news import vocabulary_terms
    from marketlens.plans.news import daily_sentiment_job, news_universe
    from marketlens.sources.tables import read_table

    d = f"{data_root}/odd"
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land_in_arrival_order(spark, read_table(spark, d, "news_responses"), "requested_at", landing)
    vocab = read_table(spark, d, "vocabulary")
    plan = query_plan(read_table(spark, d, "instruments"), read_table(spark, d, "search_phrases"))
    arts, daily = stream_news(spark, landing, state, plan, vocabulary_terms(vocab),
                              vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1), files_per_batch=1)
    cols = ["title", "media", "date", "desc", "link", "ticker", "query", "query_type", "relevant_keywords"]
    key = lambda r: (r.ticker, r.link or "")
    assert sorted(arts.select(*cols).collect(), key=key) == sorted(news_universe(spark, d).collect(), key=key)
    dk = lambda r: (r.ticker, r.date)
    got = sorted(daily.collect(), key=dk)
    want = sorted(daily_sentiment_job(spark, d).collect(), key=dk)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a.ticker, a.date, a.finbert_label_sum, a.n_articles) == (b.ticker, b.date, b.finbert_label_sum, b.n_articles)
        assert abs(a.finbert_pos_sum - b.finbert_pos_sum) < 1e-9 and abs(a.finbert_neg_sum - b.finbert_neg_sum) < 1e-9
