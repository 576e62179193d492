"""Jobs over the landed search responses: articles, tags, dedup, sentiment and totals."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.news import (
    distinct_links_per_month,
    headline_revisions,
    keyword_counts,
    media_counts,
    open_ranges,
    query_plan,
    stale_articles,
    tag_keywords,
    top_keywords,
    union_dedup,
    vocabulary_terms,
)
from marketlens.operators.returns import add_forward_returns, add_price_helpers
from marketlens.operators.sentiment import (
    DEFAULT_CLASS_ORDER,
    LEXICON_SCORER,
    daily_sentiment,
    landed_model,
    lexicon_logits_factory,
    lexicon_scores,
    model_scores,
    price_sentiment_panel,
    rolling_sentiment,
    sentiment_return_correlation,
)
from marketlens.plans.bars import CURATED_FUNDS, resolved_bars
from marketlens.schemas import DAILY_SENTIMENT_COLUMNS, NEWS, NEWS_COLUMNS, SCORE_COLUMNS, SCORED_NEWS
from marketlens.session import Staged, work_dir
from marketlens.sources.news import answered_ranges, fetch_summary, flatten_articles, response_errors
from marketlens.sources.storage import list_dirs, path_exists, read_news_csv, read_saved, save_table, write_news_csv
from marketlens.sources.tables import read_table

ARTICLE_PAYLOAD = ["title", "media", "date", "desc", "query", "query_type"]


def _articles(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return flatten_articles(read_table(spark, data_dir, "news_responses"), dedupe=dedupe)


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_plan(read_table(spark, data_dir, "instruments"),
                      read_table(spark, data_dir, "search_phrases"))


def _terms(spark: SparkSession, data_dir: str, polarity: int | None = None) -> list[str]:
    return vocabulary_terms(read_table(spark, data_dir, "vocabulary"), polarity)


def news_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of every successful response."""
    return _articles(spark, data_dir).select(
        "request_id", "article_pos", "query", "requested_at", "title", "media", "date", "desc", "link")


def news_refetch_plan(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2010, 1, 1), end: dt.date | None = None) -> DataFrame:
    """Date ranges that each planned search must still be asked for; ``end`` is the last day asked for so far unless given."""
    responses = read_table(spark, data_dir, "news_responses")
    end = end or responses.agg(F.max("to_date")).first()[0] or start
    return open_ranges(news_query_plan(spark, data_dir), answered_ranges(responses), start, end)


def news_query_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search phrases per ticker of the universe."""
    return _plan(spark, data_dir)


def news_keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms found in each article's title and description."""
    tagged = tag_keywords(_articles(spark, data_dir), _terms(spark, data_dir))
    return tagged.select("request_id", "article_pos", "relevant_keywords")


def news_union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surviving (first) occurrence of each link per ticker."""
    arts = _articles(spark, data_dir, dedupe=False)
    return union_dedup(arts, _plan(spark, data_dir)).select("ticker", "link", "request_id", "article_pos")


def build_news_universe(articles: DataFrame, plan: DataFrame, terms: list[str],
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """The tagged, deduplicated article table (tags computed for survivors only).

    ``start <= date < end`` in UTC days, either bound optional, is applied to the survivors,
    so a narrowed table never differs from the same rows of the full one.  With a bound,
    articles without a date are left out.
    """
    survivors = union_dedup(articles, plan, ARTICLE_PAYLOAD)
    if start is not None:
        survivors = survivors.where(F.col("date") >= F.lit(f"{start}T00:00:00Z").cast("timestamp"))
    if end is not None:
        survivors = survivors.where(F.col("date") < F.lit(f"{end}T00:00:00Z").cast("timestamp"))
    return tag_keywords(survivors, terms).select(*NEWS_COLUMNS)


def news_articles(spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """The article table for all instruments or the given ``tickers``, without saving it."""
    plan = _plan(spark, data_dir)
    if tickers is not None:
        plan = plan.where(F.col("ticker").isin(list(tickers)))
    return build_news_universe(_articles(spark, data_dir, dedupe=False), plan, _terms(spark, data_dir), start, end)


def news_universe(spark: SparkSession, data_dir: str, out_path: str | None = None, tickers: Sequence[str] | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """The article table for the whole ticker universe, saved and read back."""
    path = out_path or work_dir(spark, "news_universe")
    save_table(news_articles(spark, data_dir, tickers, start, end), path)
    return read_saved(spark, path, schema=NEWS)


def news_universe_slice(spark: SparkSession, data_dir: str, tickers: Sequence[str] = tuple(CURATED_FUNDS),
                        start: str | None = "2025-11-01", end: str | None = None) -> DataFrame:
    """The article table for chosen tickers and publication dates, saved and read back."""
    return news_universe(spark, data_dir, tickers=tickers, start=start, end=end)


def news_universe_write(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the article table, write it as CSV and return it read back."""
    path = out_path or work_dir(spark, "news_universe")
    write_news_csv(news_articles(spark, data_dir), path)
    return read_news_csv(spark, path)


def news_csv_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The article table saved as CSV and read back."""
    return news_universe_write(spark, data_dir, out_path)


def news_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that produced no articles, with the reason."""
    return response_errors(read_table(spark, data_dir, "news_responses"))


def news_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes, article entries and distinct links per query."""
    return fetch_summary(read_table(spark, data_dir, "news_responses"))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct links per query and month."""
    return distinct_links_per_month(_articles(spark, data_dir, dedupe=False))


def keyword_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated articles per ticker mentioning each term."""
    return keyword_counts(news_articles(spark, data_dir))


def top_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most mentioned terms per ticker."""
    return top_keywords(keyword_counts(news_articles(spark, data_dir)), 5)


def media_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per outlet and ticker."""
    articles = _articles(spark, data_dir, dedupe=False)
    return media_counts(union_dedup(articles, _plan(spark, data_dir), ["media", "date"]))


def news_headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links served with more than one headline."""
    return headline_revisions(_articles(spark, data_dir))


def stale_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles published before their request's date range."""
    return stale_articles(_articles(spark, data_dir))


# --- sentiment ----------------------------------------------------------------

def lexicon_scored(spark: SparkSession, data_dir: str, news: DataFrame | None = None) -> DataFrame:
    """Articles scored by the word-list stand-in (column expressions, no Python)."""
    news = news if news is not None else news_articles(spark, data_dir)
    vocab = read_table(spark, data_dir, "vocabulary")
    scored = lexicon_scores(news, vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1))
    return scored.select(*NEWS_COLUMNS, *SCORE_COLUMNS)


def text_key() -> F.Column:
    """Identifies what a scorer reads of an article: its title and description."""
    return F.sha2(F.to_json(F.struct("title", "desc")), 256)


def score_distinct_texts(news: DataFrame, score) -> DataFrame:
    """Adds the score columns, with each different text scored once for all its tickers.

    ``score`` maps a table with ``title`` and ``desc`` to the same rows with the score columns.
    """
    staged = Staged(news.withColumn("_text_key", text_key()), "articles").df
    texts = staged.groupBy("_text_key").agg(F.first(F.struct("title", "desc")).alias("text")).select("_text_key", "text.*")
    return staged.join(score(texts).select("_text_key", *SCORE_COLUMNS), "_text_key").drop("_text_key")


def lexicon_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-article stand-in scores: three probabilities and a label."""
    return lexicon_scored(spark, data_dir)


def news_sentiment_score(spark: SparkSession, data_dir: str, factory=None,
                         scorer_name: str | None = None,
                         class_order: Sequence[str] = DEFAULT_CLASS_ORDER) -> DataFrame:
    """Per-article scores from a model, batched on the executors.

    ``factory`` builds the model (see :func:`marketlens.operators.sentiment.onnx_model_factory`).
    ``class_order`` names its outputs by position, as the model's label map does.
    Without one, the word-list stand-in runs through the same batched path,
    and ``sentiment_model`` says so.
    """
    if factory is None:
        vocab = read_table(spark, data_dir, "vocabulary")
        factory = lexicon_logits_factory(vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1))
        scorer_name, class_order = LEXICON_SCORER, DEFAULT_CLASS_ORDER
    scored = score_distinct_texts(news_articles(spark, data_dir), lambda texts: model_scores(texts, factory, class_order))
    return scored.select(*NEWS_COLUMNS, *SCORE_COLUMNS, F.lit(scorer_name or "model").alias("sentiment_model"))


def sentiment_model_scores(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All articles scored by the landed sentiment model, saved as CSV and read back.

    Every output of the model is named by its own label map; a map without one of the three
    classes fails the job.
    """
    factory, labels = landed_model(read_table(spark, data_dir, "sentiment_model_files"))
    scored = score_distinct_texts(news_articles(spark, data_dir), lambda texts: model_scores(texts, factory, labels))
    path = out_path or work_dir(spark, "news_scored")
    write_news_csv(scored, path, SCORED_NEWS)
    return read_news_csv(spark, path, schema=SCORED_NEWS)


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment totals per ticker from the stand-in scores."""
    return daily_sentiment(lexicon_scored(spark, data_dir)).select(*DAILY_SENTIMENT_COLUMNS)


def sentiment_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5- and 20-day net sentiment and article counts."""
    return rolling_sentiment(daily_sentiment(lexicon_scored(spark, data_dir)))


def _price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = add_forward_returns(add_price_helpers(resolved_bars(spark, data_dir)))
    return price_sentiment_panel(prices, daily_sentiment(lexicon_scored(spark, data_dir)))


def price_sentiment_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices and labels joined with daily sentiment."""
    return _price_panel(spark, data_dir)


def sentiment_forward_return_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily net sentiment and next-day return per ticker."""
    return sentiment_return_correlation(_price_panel(spark, data_dir))


# --- the scoring job ------------------------------------------------------------

#: New texts of which the scores are saved together; a stopped run repeats at most these.
PORTION_TEXTS = 1_000_000


def run_scoring_job(spark: SparkSession, news: DataFrame, out_dir: str, score, scorer: str,
                    portion_texts: int = PORTION_TEXTS) -> DataFrame:
    """Score new texts, save the scores, then total them per ticker and day of the articles.

    ``score`` maps an article DataFrame to the same rows with the four score columns, and
    ``scorer`` names everything that its scores depend on.  Scores belong to a scorer and a
    text (title and description) and are saved under ``<out_dir>/news_scored/`` in
    portions, each complete once written.  A text is scored once, whatever tickers it is
    found for, and not again in later runs with the same scorer or after a stop.
    Tickers and dates come from the current articles.  The totals are saved to
    ``<out_dir>/daily_sentiment`` and returned read back.
    """
    scored_root = f"{out_dir.rstrip('/')}/news_scored"
    score_schema = ("scorer string, _text_key string, finbert_positive double, finbert_negative double, "
                    "finbert_neutral double, finbert_label int")

    def saved_scores() -> DataFrame:
        parts = [f"{scored_root}/{d}" for d in list_dirs(spark, scored_root)
                 if path_exists(spark, f"{scored_root}/{d}")]
        saved = spark.read.schema(score_schema).parquet(*parts) if parts else spark.createDataFrame([], score_schema)
        return saved.where(F.col("scorer") == scorer).drop("scorer")

    staged = [Staged(news.withColumn("_text_key", text_key()), "articles")]
    try:
        current = staged[0].df
        staged.append(Staged(current.select("_text_key", "title", "desc").join(saved_scores(), "_text_key", "left_anti")
                             .dropDuplicates(["_text_key"]), "new_texts"))
        todo = staged[1].df
        portions = -(-todo.count() // portion_texts)
        for portion in range(portions):
            part = todo.where(F.pmod(F.xxhash64("_text_key"), F.lit(portions)) == portion)
            (score(part).select(F.lit(scorer).alias("scorer"), "_text_key", *SCORE_COLUMNS)
             .write.mode("errorifexists").parquet(f"{scored_root}/run-{uuid.uuid4().hex}"))

        # Two runs at once may have saved the same text twice.
        scores = saved_scores().dropDuplicates(["_text_key"])
        daily = daily_sentiment(current.join(scores, "_text_key")).select(*DAILY_SENTIMENT_COLUMNS)
        daily_path = f"{out_dir.rstrip('/')}/daily_sentiment"
        daily.write.mode("overwrite").parquet(daily_path)
    finally:
        for table in staged:
            table.release()
    return spark.read.parquet(daily_path)


def sentiment_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score all articles with the stand-in scorer, save scores and daily totals."""
    vocab = read_table(spark, data_dir, "vocabulary")
    pos, neg = vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1)
    terms = hashlib.sha256(json.dumps([pos, neg]).encode()).hexdigest()
    return run_scoring_job(spark, news_articles(spark, data_dir),
                           out_dir or work_dir(spark, "sentiment_scoring"),
                           lambda df: lexicon_scores(df, pos, neg), f"{LEXICON_SCORER}:{terms}")


def feature_sentiment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators per bar with the day's and the trailing 5/20-day net sentiment.

    The research table for signal models that use price state and news flow
    together: one row per resolved bar.
    """
    from marketlens.operators.indicators import add_technical_features
    from marketlens.operators.sentiment import feature_sentiment_panel as panel

    feats = add_technical_features(resolved_bars(spark, data_dir).drop("ingested_at"))
    return panel(feats, daily_sentiment(lexicon_scored(spark, data_dir)))
