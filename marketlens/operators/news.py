"""Article operators: search plan, keyword tags, first-occurrence dedup and reports.

Keyword matching is case-insensitive substring matching (no word boundaries),
so ``again`` matches ``gain``; every matching term is reported once, sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_day, with_computed
from marketlens.functions.text import article_text, lower_text

RANK_FIELDS = ["query_pos", "requested_at", "request_id", "article_pos"]


def query_plan(instruments: DataFrame, phrases: DataFrame) -> DataFrame:
    """Search queries per ticker: its phrases, else ``'<ticker> ETF'`` at position 1, type ``etf``.

    Phrases of tickers missing from ``instruments`` give no rows; a phrase shared
    by two tickers gives a row for each.
    """
    tickers = instruments.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    ph = phrases.select("ticker", "phrase_pos", "phrase", "query_type").distinct()
    joined = tickers.join(ph, "ticker", "left")
    return joined.select(
        "ticker",
        F.coalesce("phrase_pos", F.lit(1)).cast("int").alias("query_pos"),
        F.coalesce("phrase", F.concat(F.col("ticker"), F.lit(" ETF"))).alias("query"),
        F.coalesce("query_type", F.lit("etf")).alias("query_type"),
    )


def vocabulary_terms(vocabulary: DataFrame, polarity: int | None = None) -> list[str]:
    """Distinct lower-cased terms (optionally of one polarity), sorted by code point.

    The vocabulary is a fixed list kept by hand, so its terms become part of the plan.
    """
    v = vocabulary
    if polarity is not None:
        v = v.where(F.col("polarity") == polarity)
    terms = v.select(lower_text("term").alias("t")).where(F.col("t").isNotNull()).distinct()
    return sorted(r.t for r in terms.collect())


def matched_terms(text: Column, terms: list[str]) -> Column:
    """Sorted distinct ``terms`` that occur in ``text`` (already lower case)."""
    if not terms:
        return F.array().cast("array<string>")
    arr = F.array(*[F.lit(t) for t in terms])
    return F.filter(arr, lambda k: text.contains(k))


def tag_keywords(articles: DataFrame, terms: list[str], out_col: str = "relevant_keywords",
                 title: str = "title", desc: str = "desc") -> DataFrame:
    """Adds ``out_col``: the terms found in ``lower(title + ' ' + desc)``, sorted, distinct."""
    terms = sorted(set(terms))
    with_text = with_computed(articles, "_lower_text", lower_text(article_text(title, desc)))
    return with_text.withColumn(out_col, matched_terms(F.col("_lower_text"), terms)).drop("_lower_text")


def first_per_key(rows: DataFrame, keys: list[str], rank: list[str], payload: list[str]) -> DataFrame:
    """The row with the smallest ``rank`` per key, carrying ``payload`` columns.

    A ``min`` over a struct that leads with the rank fields: an aggregate with a
    map-side partial step, so a key served thousands of times is reduced in
    every task before the shuffle and no key's rows are gathered in one place.
    NULL keys form one group.
    """
    best = F.min(F.struct(*[F.col(c) for c in rank + payload])).alias("_best")
    out = rows.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rank + payload])


def union_dedup(articles: DataFrame, plan: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The first occurrence of each link per ticker across all queries and requests.

    Articles are matched to plan rows on exactly their query; the survivor is the
    first by ``query_pos, requested_at, request_id, article_pos``.
    """
    return first_per_key(with_plan(articles, plan), ["ticker", "link"], RANK_FIELDS, payload or [])


def with_plan(articles: DataFrame, plan: DataFrame) -> DataFrame:
    """Articles with each plan row that has exactly their query.

    The plan, a few phrases per ticker, is the side to broadcast.  Spark has to guess the size of
    articles parsed from text, guesses far too low, and would at times broadcast them instead.
    """
    return articles.join(F.broadcast(plan), "query")


def open_ranges(queries: DataFrame, answers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Date ranges from ``start`` to ``end`` that no complete answer covers, per query.

    ``reason`` is ``cut`` where only answers cut short cover the days, else ``missing``.  Answers
    count as changes on their first day and the day after their last; summed in order of days they
    tell how many hold, so no range is spelt out by day and repeated answers do no harm.
    """
    first, after = F.greatest("from_date", F.lit(start)), F.date_add(F.least("to_date", F.lit(end)), 1)
    full, cut = (~F.col("cut")).cast("int"), F.col("cut").cast("int")
    change = lambda day, n_full, n_cut: F.struct(day.alias("day"), n_full.alias("n_full"), n_cut.alias("n_cut"))
    changes = (answers.where(first < after)
               .select("query", F.inline(F.array(change(first, full, cut), change(after, -full, -cut))))
               .groupBy("query", "day").agg(F.sum("n_full").alias("n_full"), F.sum("n_cut").alias("n_cut")))
    none = F.lit(0).cast("long")
    bounds = queries.select("query").distinct().select(
        "query", F.inline(F.array(*[change(F.lit(d), none, none) for d in (start, end + dt.timedelta(days=1))])))
    planned = changes.join(queries.select("query").distinct(), "query", "left_semi")
    days = planned.unionByName(bounds).groupBy("query", "day").agg(F.sum("n_full").alias("n_full"), F.sum("n_cut").alias("n_cut"))
    by_day = Window.partitionBy("query").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    state = F.when(F.sum("n_full").over(so_far) > 0, "done").when(F.sum("n_cut").over(so_far) > 0, "cut").otherwise("missing")
    spans = days.select("query", "day", F.lead("day").over(by_day).alias("next_day"), state.alias("reason")).where("next_day IS NOT NULL")
    begins = F.coalesce(F.lag("reason").over(by_day) != F.col("reason"), F.lit(True)).cast("int")
    runs = spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(so_far))
    return (runs.where("reason <> 'done'").groupBy("query", "run", "reason")
            .agg(F.min("day").alias("from_date"), F.date_sub(F.max("next_day"), 1).alias("to_date"))
            .select("query", "from_date", "to_date", "reason"))


def keyword_counts(news: DataFrame) -> DataFrame:
    """Deduplicated articles per ticker mentioning each term."""
    return (news.select("ticker", F.explode("relevant_keywords").alias("term"))
            .groupBy("ticker", "term").agg(F.count("*").alias("n_articles")))


def top_keywords(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned terms per ticker (ties by term, code-point order)."""
    w = Window.partitionBy("ticker").orderBy(F.col("n_articles").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("ticker", F.col("rank").cast("int").alias("rank"), "term", "n_articles"))


def media_counts(news: DataFrame) -> DataFrame:
    """Articles per (ticker, outlet), with first and last publication time."""
    return news.groupBy("ticker", "media").agg(
        F.count("*").alias("n_articles"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def headline_revisions(articles: DataFrame) -> DataFrame:
    """Links served with more than one distinct headline (NULL counts as one).

    Two aggregation levels, per (link, title) and then per link, keep the work
    spread however often one link is served.
    """
    order = F.struct("requested_at", "request_id", "article_pos")
    a = articles.where(F.col("link").isNotNull()).withColumn("_o", order)
    per_title = a.groupBy("link", "title").agg(
        F.count("*").alias("_n"), F.min("_o").alias("_first"), F.max("_o").alias("_last"))
    per_link = per_title.groupBy("link").agg(
        F.count("*").alias("n_titles"), F.sum("_n").alias("n_rows"),
        F.min_by("title", "_first").alias("first_title"),
        F.max_by("title", "_last").alias("last_title"))
    return per_link.where(F.col("n_titles") > 1).select(
        "link", "n_titles", "n_rows", "first_title", "last_title")


def stale_articles(articles: DataFrame) -> DataFrame:
    """Articles published (UTC day) before the first day of their request's range."""
    day = utc_day("date")
    return (articles.where(F.col("date").isNotNull() & (day < F.col("from_date")))
            .select("request_id", "article_pos", "link", "date", "from_date",
                    F.datediff("from_date", day).cast("int").alias("days_early")))


def distinct_links_per_month(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null links per query and UTC month of the request.

    A HyperLogLog++ sketch per group (relative standard deviation ``rsd``) merges
    map-side, so the cost does not depend on how many links a group holds.
    """
    month = F.trunc(utc_day("requested_at"), "month")
    return (articles.where(F.col("link").isNotNull())
            .groupBy("query", month.alias("month"))
            .agg(F.approx_count_distinct("link", rsd).alias("approx_links")))
