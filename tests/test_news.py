"""Search responses, query plan, keyword tags, dedup and sentiment on hand-built input.

All responses, headlines and links below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import T0, responses_df
from marketlens.operators.news import open_ranges, query_plan, tag_keywords, union_dedup
from marketlens.operators.sentiment import daily_sentiment, lexicon_scores, model_scores
from marketlens.schemas import INSTRUMENTS, NEWS_RESPONSES, SEARCH_PHRASES
from marketlens.sources.news import answered_ranges, fetch_summary, flatten_articles, response_errors

T = dt.datetime(2024, 3, 1, 12, 0)
FROM = dt.date(2024, 2, 1)


def body(*articles, status="ok"):
    return json.dumps({"status": status, "totalResults": len(articles), "articles": list(articles)})


def art(title, url, when="2024-02-10T10:00:00Z", source=None, desc="d"):
    return {"source": source if source is not None else {"id": None, "name": "Wire"}, "title": title,
            "description": desc, "url": url, "publishedAt": when}


def test_only_text_and_named_objects_are_outlets(spark):
    sources = {"Wire": "Wire", "[1]": "[1]", '{"name":"x"}': '{"name":"x"}', "": "", "5": "5", "true": "true"}
    cases = [*sources.items(), (5, None), (True, None), ([1], None), ({"id": "w"}, None), ({"name": None}, None), ({"name": "Pa\tper"}, "Pa\tper")]
    response = body(*[art("t", f"u{i}", source=s) for i, (s, _) in enumerate(cases)])
    flat = flatten_articles(responses_df(spark, [(1, "q", T, FROM, response)])).orderBy("article_pos").collect()
    assert [r.media for r in flat] == [media for _, media in cases]


def test_failed_empty_and_bad_date_responses(spark):
    rows = [
        (1, "q", T, FROM, json.dumps({"status": "error", "code": "rateLimited", "message": "slow down"})),
        (2, "q", T, FROM, body()),
        (3, "q", T, FROM, body(art("a", "u1", when="31/02/2024"), art("b", "u2", when="2024-02-10 09:30"),
                                art("c", "u3", when="2024-02-10T04:00:00-05:00", source="Plain"))),
        # A deliberately truncated body.
        (4, "q", T, FROM, body(art("x", "u9"))[:-20]),
        (5, "q", T, FROM, None),
        (3, "q", T, FROM, body(art("a", "u1", when="31/02/2024"), art("b", "u2", when="2024-02-10 09:30"),
                                art("c", "u3", when="2024-02-10T04:00:00-05:00", source="Plain"))),
    ]
    df = responses_df(spark, rows)
    flat = sorted(flatten_articles(df).collect(), key=lambda r: r.article_pos)
    assert [(r.request_id, r.article_pos) for r in flat] == [(3, 0), (3, 1), (3, 2)]
    assert flat[0].date is None
    assert flat[1].date == dt.datetime(2024, 2, 10, 9, 30)
    assert flat[2].date == dt.datetime(2024, 2, 10, 9, 0) and flat[2].media == "Plain"
    assert flat[0].media == "Wire"
    reasons = {r.request_id: (r.reason, r.code) for r in response_errors(df).collect()}
    assert reasons == {1: ("error", "rateLimited"), 2: ("empty", None), 4: ("unparseable", None),
                       5: ("no_response", None)}
    (s,) = fetch_summary(df).collect()
    assert (s.n_requests, s.n_ok, s.n_failed, s.n_articles, s.n_links) == (5, 2, 3, 3, 3)


def test_unknown_ticker_gets_a_default_query(spark):
    inst = spark.createDataFrame([("XYZ", "n", "etf", "X", 1, dt.date(2020, 1, 1), None)], INSTRUMENTS)
    ph = spark.createDataFrame([("ABC", 1, "ABC ETF", "etf")], SEARCH_PHRASES)
    assert [tuple(r) for r in query_plan(inst, ph).collect()] == [("XYZ", 1, "XYZ ETF", "etf")]


def test_substring_tags(spark):
    df = spark.createDataFrame([("Federal Reserve acts again", None), (None, None)], "title string, desc string")
    out = [r.relevant_keywords for r in tag_keywords(df, ["fed", "federal reserve", "gain", "rally"]).collect()]
    assert out == [["fed", "federal reserve", "gain"], []]


def test_tags_of_any_letters(spark):
    df = spark.createDataFrame([("Federal Reserve acts again", "Åkerlund cut"), (None, None)], "title string, desc string")
    tags = [r.relevant_keywords for r in tag_keywords(df, ["fed", "federal reserve", "gain", "åkerlund", "cut"]).collect()]
    assert tags == [["cut", "fed", "federal reserve", "gain", "åkerlund"], []]


def test_first_occurrence_per_ticker_and_link(spark):
    rows = [
        (10, "Q2", T, FROM, body(art("late", "L"))),
        (11, "Q1", T + dt.timedelta(days=1), FROM, body(art("other", "M"), art("early", "L"))),
    ]
    arts = flatten_articles(responses_df(spark, rows), dedupe=False)
    inst = spark.createDataFrame([("AAA", "n", "etf", "X", 1, dt.date(2020, 1, 1), None),
                                  ("BBB", "n", "etf", "X", 1, dt.date(2020, 1, 1), None)], INSTRUMENTS)
    ph = spark.createDataFrame([("AAA", 1, "Q1", "etf"), ("AAA", 2, "Q2", "etf"), ("BBB", 1, "Q2", "etf")],
                               SEARCH_PHRASES)
    out = union_dedup(arts, query_plan(inst, ph), ["title"])
    got = {(r.ticker, r.link): (r.request_id, r.article_pos, r.title) for r in out.collect()}
    assert got == {("AAA", "L"): (11, 1, "early"), ("AAA", "M"): (11, 0, "other"), ("BBB", "L"): (10, 0, "late")}


def test_lexicon_scores_and_blank_text(spark):
    df = spark.createDataFrame([("Shares soar and climb", "then slide"), ("  ", None), (None, None)],
                               "title string, desc string")
    rows = lexicon_scores(df, ["soar", "climb"], ["slide"]).collect()
    assert [(r.finbert_positive, r.finbert_negative, r.finbert_neutral, r.finbert_label) for r in rows] == [
        (0.5, 0.25, 0.25, 1), (0.0, 0.0, 1.0, 0), (0.0, 0.0, 1.0, 0)]


def test_model_path_label_ignores_neutral_and_blank_is_neutral(spark):
    import math

    def factory():
        # A fixed made-up model: logits whose softmax is 0.01 / 0.97 / 0.02.
        return lambda texts: [[math.log(0.01), math.log(0.97), math.log(0.02)] for _ in texts]

    df = spark.createDataFrame([("something", "here"), (" \t", None)], "title string, desc string")
    rows = model_scores(df, factory).collect()
    assert rows[0].finbert_label == 1
    assert math.isclose(rows[0].finbert_positive, 0.02) and math.isclose(rows[0].finbert_neutral, 0.97)
    assert (rows[1].finbert_positive, rows[1].finbert_negative, rows[1].finbert_neutral, rows[1].finbert_label) == (
        0.0, 0.0, 1.0, 0)


def test_model_path_with_the_stand_in_agrees_with_the_expression(spark, data_root):
    from marketlens.operators.news import vocabulary_terms
    from marketlens.operators.sentiment import lexicon_logits_factory
    from marketlens.plans.news import news_universe
    from marketlens.sources.tables import read_table

    d = f"{data_root}/odd"
    vocab = read_table(spark, d, "vocabulary")
    pos, neg = vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1)
    news = news_universe(spark, d)
    a = lexicon_scores(news, pos, neg)
    b = model_scores(news, lexicon_logits_factory(pos, neg))
    key = ["ticker", "link"]
    cols = ["finbert_positive", "finbert_negative", "finbert_neutral", "finbert_label"]
    ra = {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in a.collect()}
    rb = {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        assert ra[k][3] == rb[k][3]
        assert all(abs(x - y) < 1e-12 for x, y in zip(ra[k][:3], rb[k][:3]))
        assert abs(sum(ra[k][:3]) - 1.0) < 1e-12


def test_daily_totals_count_titled_articles(spark):
    df = spark.createDataFrame(
        [("A", "t1", dt.datetime(2024, 1, 2, 23, 0), 0.5, 0.25, 0.25, 1),
         ("A", None, dt.datetime(2024, 1, 2, 1, 0), 0.0, 0.5, 0.5, -1),
         ("A", "t3", None, 1.0, 0.0, 0.0, 1)],
        "ticker string, title string, date timestamp, finbert_positive double, finbert_negative double, "
        "finbert_neutral double, finbert_label int")
    (row,) = daily_sentiment(df).collect()
    assert (row.date, row.finbert_pos_sum, row.finbert_neg_sum, row.finbert_label_sum, row.n_articles) == (
        dt.date(2024, 1, 2), 0.5, 0.75, 0, 1)


def test_survivors_do_not_depend_on_partitioning(spark, data_root):
    from marketlens.plans.news import build_news_universe
    from marketlens.sources.tables import read_table

    d = f"{data_root}/odd"
    plan = query_plan(read_table(spark, d, "instruments"), read_table(spark, d, "search_phrases"))
    terms = ["rc", "cut", "soar"]
    responses = read_table(spark, d, "news_responses")
    a = build_news_universe(flatten_articles(responses, dedupe=False), plan, terms)
    shuffled = responses.repartition(17).sortWithinPartitions(F.rand(7))
    b = build_news_universe(flatten_articles(shuffled, dedupe=False), plan, terms)
    key = lambda r: (r.ticker, r.link or "")
    assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)


def test_narrowed_table_equals_the_same_rows_of_the_full_one(spark, data_root):
    from marketlens.plans.news import news_articles, news_universe

    d, tickers = f"{data_root}/sf0.001", ["NQX", "BLX"]
    full = [r for r in news_articles(spark, d).collect() if r.ticker in tickers and r.date]
    days = sorted(r.date.date() for r in full)
    start, end = days[len(days) // 4], days[len(days) // 2]
    want = [r for r in full if start <= r.date.date() < end]
    got = news_universe(spark, d, tickers=tickers, start=str(start), end=str(end)).collect()
    assert want and sorted(map(str, got)) == sorted(map(str, want))


def test_open_ranges_are_what_no_complete_answer_covers(spark):
    day = lambda n: dt.date(2024, 1, n)
    # Made-up answers: full from 3 to 5 (twice), cut from 4 to 8, one that reaches beyond the end, and one for another query.
    said = lambda total: json.dumps({"status": "ok", "totalResults": total, "articles": [{"url": "u"}]})
    bodies = [("q", 3, 5, said(1)), ("q", 3, 5, said(1)), ("q", 4, 8, said(2)), ("q", 12, 30, said("9")), ("other", 1, 20, said(1)),
              ("q", 1, 20, said(1)[:-1]), ("q", 1, 20, json.dumps({"status": "error"})), ("q", 9, 2, said(1)), ("q", 1, 20, None)]
    responses = spark.createDataFrame([(i, q, T0, day(a), day(b), body) for i, (q, a, b, body) in enumerate(bodies)], NEWS_RESPONSES)
    queries = spark.createDataFrame([("q",), ("q",), ("never",)], "query string")
    got = open_ranges(queries, answered_ranges(responses), day(1), day(15)).collect()
    assert sorted(map(tuple, got)) == [("never", day(1), day(15), "missing"), ("q", day(1), day(2), "missing"), ("q", day(6), day(8), "cut"),
                                       ("q", day(9), day(11), "missing")]
