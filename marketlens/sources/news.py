"""Landed search responses: parsing, flattening to articles, and request outcomes.

``news_responses`` has one row per request with the response JSON as text.  The
body is parsed with a declared schema (``from_json``); a body that is not valid
JSON is flagged through the corrupt-record field, so a truncated body gives no
articles even though the parser could read its first fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import parse_iso_timestamp
from marketlens.schemas import CORRUPT_FIELD, RESPONSE_BODY

MAX_ARTICLES = 50


def _n_articles(c: str = "j.articles") -> F.Column:
    """Number of entries in an articles array; 0 when it is missing."""
    return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds the parsed body ``j`` and ``outcome``: ``ok``, ``no_response``, ``unparseable``, ``error``.

    ``ok`` means valid JSON whose ``status`` is ``"ok"``.
    """
    j = F.from_json("body", RESPONSE_BODY, {"mode": "PERMISSIVE",
                                            "columnNameOfCorruptRecord": CORRUPT_FIELD})
    # Exploding a one-element array makes the parsed struct a generated column:
    # later filters and projections read it instead of re-inlining ``from_json``,
    # so each body is parsed exactly once.
    parsed = responses.select("*", F.explode(F.array(j)).alias("j"))
    outcome = (F.when(F.col("body").isNull(), F.lit("no_response"))
               .when(F.col("j").isNull() | F.col(f"j.{CORRUPT_FIELD}").isNotNull(), F.lit("unparseable"))
               .when(F.col("j.status") == "ok", F.lit("ok"))
               .otherwise(F.lit("error")))
    return parsed.withColumn("outcome", outcome)


def distinct_requests(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``request_id`` of the given (narrow) columns of parsed responses.

    A redelivered response is an identical copy, so any copy will do.  Bodies
    are parsed map-side first and only the selected columns are shuffled; raw
    bodies never cross the network.
    """
    return parsed.select("request_id", *[c for c in columns if c != "request_id"]).dropDuplicates(["request_id"])


def _media(source) -> F.Column:
    """``source.name`` when the source is a JSON object, the source itself when it is text, else NULL."""
    kind = F.schema_of_variant(source)
    return (F.when(kind == "STRING", F.try_variant_get(source, "$", "string"))
            .when(kind.startswith("OBJECT"), F.try_variant_get(source, "$.name", "string")))


def flatten_articles(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per article of an ``ok`` response (the first 50, ``article_pos`` from 0).

    Columns: ``request_id, article_pos, query, requested_at, from_date, title,
    media, date, desc, link``.  Failed, unparseable and empty responses give no
    rows.  With ``dedupe`` a redelivered response contributes its articles once;
    the dedup shuffles only these article columns.
    """
    parsed = parse_responses(responses).where(F.col("outcome") == "ok")
    exploded = parsed.select(
        "request_id", "query", "requested_at", "from_date",
        F.posexplode("j.articles").alias("article_pos", "a"))
    out = exploded.where(F.col("article_pos") < MAX_ARTICLES).select(
        "request_id", F.col("article_pos").cast("int").alias("article_pos"), "query", "requested_at",
        "from_date",
        F.col("a.title").alias("title"),
        _media(F.col("a.source")).alias("media"),
        parse_iso_timestamp(F.col("a.publishedAt")).alias("date"),
        F.col("a.description").alias("desc"),
        F.col("a.url").alias("link"),
    )
    return out.dropDuplicates(["request_id", "article_pos"]) if dedupe else out


def answered_ranges(responses: DataFrame) -> DataFrame:
    """``query, from_date, to_date, cut`` of every ``ok`` response.

    An answer is ``cut`` short if it says that there are more results than it holds articles.
    """
    total = F.col("j.totalResults")
    is_number = F.schema_of_variant(total).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    more = F.when(is_number, F.try_variant_get(total, "$", "double")) > _n_articles()
    return (parse_responses(responses).where(F.col("outcome") == "ok")
            .select("query", "from_date", "to_date", F.coalesce(more, F.lit(False)).alias("cut")))


def response_errors(responses: DataFrame) -> DataFrame:
    """Requests that produced no articles, with ``reason``, ``code`` and ``message``.

    Reasons: ``no_response`` (no body), ``unparseable`` (not valid JSON), ``error``
    (status other than ``ok``) and ``empty`` (``ok`` without articles).
    """
    parsed = parse_responses(responses)
    empty = (F.col("outcome") == "ok") & (_n_articles() == 0)
    reason = F.when(empty, F.lit("empty")).otherwise(F.col("outcome"))
    usable = F.col("outcome").isin("error", "ok")
    failed = parsed.withColumn("reason", reason).where(F.col("reason") != "ok").select(
        "request_id", "query", "requested_at", "reason",
        F.when(usable, F.col("j.code")).alias("code"),
        F.when(usable, F.col("j.message")).alias("message"))
    return distinct_requests(failed, failed.columns)


def fetch_summary(responses: DataFrame) -> DataFrame:
    """Per query: requests, successes, failures, article entries and distinct links.

    Requests are counted once each (a redelivered copy is dropped after parsing,
    on narrow columns).  Distinct links need no such step; they are counted in
    two aggregation steps, per (query, link) and then per query, so one busy
    query is spread over many tasks.
    """
    parsed = parse_responses(responses)
    requests = distinct_requests(parsed.select(
        "request_id", "query", "outcome",
        F.when(F.col("outcome") == "ok", _n_articles()).otherwise(0).alias("_entries")),
        ["query", "outcome", "_entries"])
    per_query = requests.groupBy("query").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") != "ok").alias("n_failed"),
        F.sum("_entries").cast("long").alias("n_articles"),
    )
    links = (parsed.where(F.col("outcome") == "ok")
             .select("query", F.explode("j.articles.url").alias("link"))
             .where(F.col("link").isNotNull())
             .groupBy("query", "link").agg(F.count("*").alias("_n"))
             .groupBy("query").agg(F.count("*").alias("n_links")))
    return (per_query.join(links, "query", "left")
            .select("query", "n_requests", "n_ok", "n_failed", "n_articles",
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
