"""Saved tables: processed-price reuse and load order, CSV round trips."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helpers import bars_df, exports_df
from marketlens.plans.prices import build_from_bars, build_from_exports, load_processed_prices
from marketlens.schemas import NEWS, PROCESSED_PRICES
from marketlens.sources.storage import read_news_csv, read_saved, save_table, write_news_csv

SAMPLE = """Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume
Ticker,AAA,BBB,AAA,BBB,AAA,BBB,AAA,BBB,AAA,BBB
2024-01-02,100.0,,101.0,,99.0,,99.5,,1000,
2024-01-03,110.0,50.0,111.0,51.0,100.0,49.0,100.5,49.5,1200,300
2024-01-04,,,,,,,,,,
"""


def test_build_saves_then_reuses_until_forced(spark, scratch):
    ex = exports_df(spark, {1: SAMPLE})
    first = build_from_exports(spark, ex, scratch)
    assert not first.reused and first.table.count() == 4
    again = build_from_exports(spark, exports_df(spark, {1: SAMPLE.replace("110.0", "120.0")}), scratch)
    assert again.reused and again.table.where("close = 120.0").count() == 0
    forced = build_from_exports(spark, exports_df(spark, {1: SAMPLE.replace("110.0", "120.0")}), scratch,
                                force_rebuild=True)
    assert not forced.reused and forced.table.where("close = 120.0").count() == 1


def test_repeated_key_fails_before_writing(spark, scratch):
    other = SAMPLE.replace("BBB", "CCC")
    with pytest.raises(ValueError, match="duplicated"):
        build_from_exports(spark, exports_df(spark, {1: SAMPLE, 2: other}), scratch)
    with pytest.raises(FileNotFoundError):
        load_processed_prices(spark, scratch, build=None, build_if_missing=False)


def test_load_prefers_parquet_then_csv_then_build(spark, scratch):
    bars = bars_df(spark, {"A": [1.0, 2.0, None, 4.0]})
    built = build_from_bars(spark, bars, f"{scratch}/csv", fmt="csv").table
    loaded = load_processed_prices(spark, f"{scratch}/csv", build=lambda: None)
    assert sorted(loaded.collect()) == sorted(built.collect())
    assert dict(loaded.dtypes)["date"] == "date"
    calls = []
    out = load_processed_prices(spark, f"{scratch}/none", build=lambda: calls.append(1) or built)
    assert calls == [1] and out is built


def test_csv_round_trip_keeps_nulls_and_doubles(spark, scratch):
    bars = bars_df(spark, {"A": [1.0 / 3.0, None, 106420751.0]})
    table = build_from_bars(spark, bars, scratch, run_checks=False).table
    save_table(table, f"{scratch}/copy.csv", "csv")
    back = read_saved(spark, f"{scratch}/copy.csv", "csv")
    assert sorted(back.collect()) == sorted(table.collect())


def test_article_csv_round_trip(spark, scratch):
    # Made-up article rows with awkward text.
    rows = [
        ('  Quoted "title", with comma\t', "Média Ünïcode", dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
         "line one\nline two\r\nline three", "https://x.example/a?b=1,2", "AAA", "q", "etf", ["a", "b's"]),
        ("", None, None, None, None, "BBB", "q", "etf", []),
        (None, "", dt.datetime(2024, 1, 2), "", "", "CCC", "q, 2", "etf", ["x"]),
    ]
    df = spark.createDataFrame(rows, NEWS)
    write_news_csv(df, f"{scratch}/news")
    write_news_csv(df, f"{scratch}/news")
    back = read_news_csv(spark, f"{scratch}/news")
    assert back.schema == NEWS
    assert sorted(back.collect(), key=lambda r: r.ticker) == sorted(df.collect(), key=lambda r: r.ticker)


def test_python_list_tags_are_accepted(spark, scratch):
    path = f"{scratch}/legacy.csv"
    with open(path, "w") as fh:
        fh.write("title,media,date,desc,link,ticker,query,query_type,relevant_keywords\n")
        fh.write("t,,2024-01-02T00:00:00.000000Z,d,l,AAA,q,etf,\"['fed', 'gain']\"\n")
    (row,) = read_news_csv(spark, path, null_marker="").collect()
    assert row.relevant_keywords == ["fed", "gain"] and row.media is None


def test_scoring_job_resumes_and_follows_the_articles(spark, scratch):
    from marketlens.plans.news import run_scoring_job
    from marketlens.schemas import NEWS

    def article(ticker, title, day):
        return Row(**{f.name: None for f in NEWS.fields} | {"ticker": ticker, "title": title, "link": title, "date": dt.datetime(2024, 1, day, 12)})

    # Made-up headlines; the first is found for two tickers.
    rows = [article("AAA", "t0", 2), article("BBB", "t0", 2), *[article("AAA", f"t{i}", 2) for i in range(1, 40)]]
    scored, calls = [], []

    def score(df, stop_at=None):
        calls.append(1)
        if len(calls) == stop_at:
            raise InterruptedError
        scored.extend(r.title for r in df.select("title").collect())
        return df.withColumns({"finbert_positive": F.lit(1.0), "finbert_negative": F.lit(0.0),
                               "finbert_neutral": F.lit(0.0), "finbert_label": F.lit(1)})

    news = spark.createDataFrame(rows, NEWS)
    with pytest.raises(InterruptedError):
        run_scoring_job(spark, news, scratch, lambda df: score(df, stop_at=3), "made-up", portion_texts=10)
    assert 0 < len(scored) < 40
    totals = {(r.ticker, r.date.day): r.n_articles for r in run_scoring_job(spark, news, scratch, score, "made-up").collect()}
    assert sorted(scored) == sorted(f"t{i}" for i in range(40))
    assert totals == {("AAA", 2): 40, ("BBB", 2): 1}

    moved = spark.createDataFrame([article("AAA", "t0", 5), *rows[1:]], NEWS)
    totals = {(r.ticker, r.date.day): r.n_articles for r in run_scoring_job(spark, moved, scratch, score, "made-up").collect()}
    assert len(scored) == 40 and totals == {("AAA", 2): 39, ("AAA", 5): 1, ("BBB", 2): 1}

    # Another scorer, or one with another vocabulary, reads every text again.
    run_scoring_job(spark, moved, scratch, score, "another")
    assert len(scored) == 80


def test_saved_parquet_is_loaded_before_csv(spark, scratch):
    from marketlens.plans.prices import report_path

    exports = exports_df(spark, {1: SAMPLE})
    build_from_exports(spark, exports, scratch)
    assert spark.read.parquet(report_path(scratch, "missing_values")).columns == ["column_name", "n_missing"]
    part = load_processed_prices(spark, scratch).limit(3).collect()
    save_table(spark.createDataFrame(part, PROCESSED_PRICES), f"{scratch}/prices_daily.csv", "csv")
    assert load_processed_prices(spark, scratch).count() == 4
    # A rebuild as CSV brings the Parquet table up to date as well.
    shorter = exports_df(spark, {1: SAMPLE.strip().rsplit("\n", 2)[0]})
    rebuilt = build_from_exports(spark, shorter, scratch, force_rebuild=True, fmt="csv").table.count()
    assert rebuilt < 4 and load_processed_prices(spark, scratch).count() == rebuilt


def test_failed_build_leaves_no_staging_folder(spark, scratch):
    from marketlens.session import checkpoint_root
    from marketlens.sources.storage import list_dirs

    root = f"{checkpoint_root(spark)}/marketlens/staging/price_rows"
    before = set(list_dirs(spark, root))
    headerless = "2024-01-02,1.0,2.0\n"
    with pytest.raises(Exception, match="header lines"):
        build_from_exports(spark, exports_df(spark, {9: headerless}), scratch)
    assert set(list_dirs(spark, root)) == before


def test_failed_rebuild_keeps_the_saved_table(spark, scratch):
    path, ticker = f"{scratch}/prices", F.concat(F.lit("T"), F.col("id").cast("string"))
    save_table(spark.range(3).select(ticker.alias("ticker")), path)
    broken = F.when(F.col("id") < 4, ticker).otherwise(F.raise_error(F.lit("broken on purpose")))
    with pytest.raises(Exception, match="broken on purpose"):
        save_table(spark.range(5).select(broken.alias("ticker")), path)
    assert spark.read.parquet(path).count() == 3
    save_table(spark.read.parquet(path).where("ticker > 'T0'"), path)
    assert sorted(r.ticker for r in spark.read.parquet(path).collect()) == ["T1", "T2"]
