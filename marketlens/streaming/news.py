"""The article table and daily sentiment kept current as search responses land.

Each micro-batch of landed responses is flattened, matched to the search plan,
reduced to its best row per ``(ticker, link)``, tagged and scored, and appended to a log of
candidates.  Nothing that is stored already is read or written again.  Readers take the
first candidate of each ``(ticker, link)``, by ``query_pos, requested_at, request_id,
article_pos``: a later arrival that ranks earlier replaces the survivor of its key, and a redelivered
response ranks exactly like its first delivery, so it changes nothing.  Daily totals come from
the survivors, so a replaced one is counted once, as its final version.
:func:`compact_news` writes the survivors now and then, to keep reading cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.operators.news import RANK_FIELDS, first_per_key, query_plan, tag_keywords, vocabulary_terms, with_plan
from marketlens.operators.sentiment import daily_sentiment, lexicon_scores
from marketlens.schemas import DAILY_SENTIMENT_COLUMNS, NEWS, NEWS_COLUMNS, NEWS_RESPONSES, SCORE_COLUMNS
from marketlens.session import work_dir
from marketlens.sources.news import flatten_articles
from marketlens.sources.tables import read_table, stream_source
from marketlens.streaming.snapshots import ChangeLog

PAYLOAD = ["title", "media", "date", "desc", "query", "query_type", "relevant_keywords",
           *SCORE_COLUMNS]

SURVIVORS = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("link", T.StringType()),
     T.StructField("query_pos", T.IntegerType()), T.StructField("requested_at", T.TimestampType()),
     T.StructField("request_id", T.LongType()), T.StructField("article_pos", T.IntegerType())]
    + [f for f in NEWS.fields if f.name in PAYLOAD]
    + [T.StructField("finbert_positive", T.DoubleType()), T.StructField("finbert_negative", T.DoubleType()),
       T.StructField("finbert_neutral", T.DoubleType()), T.StructField("finbert_label", T.IntegerType())]
)


def article_log(spark: SparkSession, state_dir: str) -> ChangeLog:
    """The log of article candidates under a stream's ``state_dir``."""
    return ChangeLog(spark, f"{state_dir}/articles", SURVIVORS, lambda rows: first_per_key(rows, ["ticker", "link"], RANK_FIELDS, PAYLOAD))


def compact_news(spark: SparkSession, state_dir: str) -> None:
    """Write the current articles of a stream in full; run it between micro-batches, as often as reading asks for."""
    article_log(spark, state_dir).compact()


def stream_news(spark: SparkSession, source_dir: str, state_dir: str, plan: DataFrame,
                terms: list[str], positive: list[str], negative: list[str],
                file_glob: str = "*.parquet", files_per_batch: int | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Run the article stream over ``source_dir`` until all landed files are processed.

    Returns ``(articles, daily_totals)`` as they are then.  Progress lives in
    ``<state_dir>/checkpoint``; appended changes are numbered by micro-batch.
    """
    log = article_log(spark, state_dir)
    plan = plan.select("ticker", "query", "query_pos", "query_type")
    reader = spark.readStream.schema(NEWS_RESPONSES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arts = with_plan(flatten_articles(batch, dedupe=False), plan)
        best = first_per_key(arts, ["ticker", "link"], RANK_FIELDS, ["title", "media", "date", "desc", "query", "query_type"])
        log.append(lexicon_scores(tag_keywords(best, terms), positive, negative), batch_id + 1)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    articles = log.read()
    return articles, daily_sentiment(articles)


def _run(spark: SparkSession, data_dir: str, state_dir: str | None) -> tuple[DataFrame, DataFrame]:
    vocab = read_table(spark, data_dir, "vocabulary")
    plan = query_plan(read_table(spark, data_dir, "instruments"), read_table(spark, data_dir, "search_phrases"))
    folder, pattern = stream_source(spark, data_dir, "news_responses")
    return stream_news(spark, folder, state_dir or work_dir(spark, "news_stream"), plan,
                       vocabulary_terms(vocab), vocabulary_terms(vocab, 1), vocabulary_terms(vocab, -1),
                       file_glob=pattern)


def news_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The deduplicated, tagged article table maintained from the response stream."""
    return _run(spark, data_dir, state_dir)[0].select(*NEWS_COLUMNS)


def daily_sentiment_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily sentiment totals per ticker maintained from the response stream."""
    return _run(spark, data_dir, state_dir)[1].select(*DAILY_SENTIMENT_COLUMNS)
