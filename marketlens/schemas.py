"""Declared schemas of the landed tables and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

INSTRUMENTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("leverage", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

DAILY_BARS = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

BAR_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

NEWS_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
    T.StructField("body", T.StringType()),
])

SEARCH_PHRASES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("phrase_pos", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("query_type", T.StringType()),
])

EXCHANGE_CALENDAR = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("date", T.DateType()),
])

SENTIMENT_MODEL_FILES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

VOCABULARY = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("term_group", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

LANDED_TABLES = {
    "instruments": INSTRUMENTS,
    "daily_bars": DAILY_BARS,
    "bar_exports": BAR_EXPORTS,
    "news_responses": NEWS_RESPONSES,
    "search_phrases": SEARCH_PHRASES,
    "vocabulary": VOCABULARY,
    "exchange_calendar": EXCHANGE_CALENDAR,
    "sentiment_model_files": SENTIMENT_MODEL_FILES,
}

# One search-response article.  ``source`` is an object with ``name`` in most responses
# but a plain string in some; a variant keeps the type that it has in the JSON.
ARTICLE = T.StructType([
    T.StructField("source", T.VariantType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
])

CORRUPT_FIELD = "_corrupt_record"

RESPONSE_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("totalResults", T.VariantType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

PROCESSED_PRICE_COLUMNS = [
    "date", "ticker", "open", "high", "low", "close", "adj_close", "volume",
    "ret_1d", "log_ret_1d", "ret_fwd_1d", "ret_fwd_5d", "vol_20d",
]

PROCESSED_PRICES = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PROCESSED_PRICE_COLUMNS[2:]]
)

FEATURE_COLUMNS = PROCESSED_PRICE_COLUMNS + [
    "sma_10", "sma_20", "sma_50", "sma_200", "trend_20_50_up", "trend_50_200_up",
    "mom_5", "mom_20", "mom_60", "vol_10d", "vol_60d", "dd_60d",
    "vol_ma_20", "vol_ma_60", "vol_z_20", "vol_z_60", "dollar_vol",
    "dist_to_20d_high", "dist_to_20d_low", "breakout_20d_high", "breakdown_20d_low",
]

NEWS_COLUMNS = ["title", "media", "date", "desc", "link", "ticker", "query",
                "query_type", "relevant_keywords"]

NEWS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("desc", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("relevant_keywords", T.ArrayType(T.StringType())),
])

SCORE_COLUMNS = ["finbert_positive", "finbert_negative", "finbert_neutral", "finbert_label"]

SCORED_NEWS = T.StructType(
    NEWS.fields + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS[:3]] + [T.StructField(SCORE_COLUMNS[3], T.IntegerType())])

DAILY_SENTIMENT_COLUMNS = ["ticker", "date", "finbert_pos_sum", "finbert_neg_sum",
                           "finbert_neu_sum", "finbert_label_sum", "n_articles"]
