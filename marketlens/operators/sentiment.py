"""Article sentiment: three class probabilities and a label, then daily totals.

Two scorers produce the same output columns (``finbert_positive``, ``finbert_negative``,
``finbert_neutral`` and ``finbert_label``):

* a pretrained three-class model, run as batched inference on the executors
  (an iterator pandas UDF loads the model once per task and scores
  Arrow batches; softmax, the blank-text rule and the label are then column
  expressions);
* a deterministic word-list stand-in, written entirely as column expressions.
  It is a stand-in for tests and pipelines without a model, not model output.

The label ignores the neutral class: +1 if positive > negative, -1 if the
reverse, else 0.  Blank text scores neutral 1.0.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import utc_day, with_computed
from marketlens.functions.text import article_text, lower_text
from marketlens.operators.news import matched_terms

# The order of a checkpoint's output classes, as the financial sentiment model
# this pipeline was built around emits them.
DEFAULT_CLASS_ORDER = ("negative", "neutral", "positive")
LEXICON_SCORER = "lexicon-stand-in"


def _label(pos: Column, neg: Column) -> Column:
    return F.when(pos > neg, F.lit(1)).when(neg > pos, F.lit(-1)).otherwise(F.lit(0))


def model_text(title: str = "title", desc: str = "desc", null_text: str = "") -> Column:
    """``(title + ' ' + desc).strip()``; a missing part reads as ``null_text``.

    Python's ``strip`` removes all surrounding white space (tabs and newlines
    included), which ``trim`` alone would not.
    """
    t = F.coalesce(F.col(title), F.lit(null_text))
    d = F.coalesce(F.col(desc), F.lit(null_text))
    return F.regexp_replace(F.concat(t, F.lit(" "), d), r"^\s+|\s+$", "")


def lexicon_scores(articles: DataFrame, positive_terms: Sequence[str],
                   negative_terms: Sequence[str]) -> DataFrame:
    """The word-list stand-in scorer, as column expressions.

    P and N count the distinct positive and negative terms found (substring,
    case-insensitive) in ``title + ' ' + desc``; the scores are P/(P+N+1),
    N/(P+N+1) and 1/(P+N+1), so they sum to 1 and blank text is neutral.
    """
    with_text = with_computed(articles, "_lower_text", lower_text(article_text()))
    text = F.col("_lower_text")
    with_counts = with_computed(
        with_text, "_pn",
        F.struct(F.size(matched_terms(text, sorted(set(positive_terms)))).alias("p"),
                 F.size(matched_terms(text, sorted(set(negative_terms)))).alias("n")))
    p, n = F.col("_pn.p"), F.col("_pn.n")
    total = p + n + 1
    scored = with_counts.withColumns({
        "finbert_positive": p / total,
        "finbert_negative": n / total,
        "finbert_neutral": F.lit(1.0) / total,
    })
    scored = scored.withColumn("finbert_label", _label(F.col("finbert_positive"), F.col("finbert_negative")))
    return scored.drop("_lower_text", "_pn")


# --- batched model inference --------------------------------------------------

ScorerFactory = Callable[[], Callable[[list[str]], "Sequence[Sequence[float]]"]]


def model_scores(articles: DataFrame, factory: ScorerFactory,
                 class_order: Sequence[str] = DEFAULT_CLASS_ORDER,
                 null_text: str = "", scorer_name: str | None = None) -> DataFrame:
    """Score articles with a model built by ``factory`` (texts -> logits, one row per text).

    ``factory`` runs once per task; the Arrow batches of its partition stream
    through it.  Blank texts are not sent to the model.  ``class_order`` names
    the model's output columns; read it from the model's own label map when it
    has one.
    """
    order = [c.lower() for c in class_order]
    absent = {"positive", "negative", "neutral"} - set(order)
    if absent:
        raise ValueError(f"the model has no output for {', '.join(sorted(absent))}")
    idx = {name: order.index(name) for name in ("positive", "negative", "neutral")}
    text = model_text(null_text=null_text)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for texts in batches:
            mask = texts.str.len() > 0
            out = pd.Series([None] * len(texts), dtype=object)
            if mask.any():
                scored = model(texts[mask].tolist())
                out[mask.to_numpy()] = pd.Series([list(map(float, r)) for r in scored], dtype=object).to_numpy()
            yield out

    with_text = with_computed(articles, "_text", text)
    with_logits = with_computed(with_text, "_logits", F.when(F.length("_text") > 0, logits(F.col("_text"))))
    mx = F.array_max("_logits")
    exps = F.transform("_logits", lambda x: F.exp(x - mx))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda x: x / total)
    blank = F.col("_logits").isNull()

    def prob(name: str, blank_value: float) -> Column:
        return F.when(blank, F.lit(blank_value)).otherwise(F.col("_p")[idx[name]])

    out = with_computed(with_logits, "_p", probs).withColumns({
        "finbert_positive": prob("positive", 0.0),
        "finbert_negative": prob("negative", 0.0),
        "finbert_neutral": prob("neutral", 1.0),
    }).withColumn("finbert_label", _label(F.col("finbert_positive"), F.col("finbert_negative")))
    if scorer_name:
        out = out.withColumn("sentiment_model", F.lit(scorer_name))
    return out.drop("_text", "_logits", "_p")


def lexicon_logits_factory(positive_terms: Sequence[str], negative_terms: Sequence[str],
                           class_order: Sequence[str] = DEFAULT_CLASS_ORDER) -> ScorerFactory:
    """The stand-in word-list scorer packaged as a model: logits whose softmax is its scores."""
    pos = sorted(set(positive_terms))
    neg = sorted(set(negative_terms))
    order = [c.lower() for c in class_order]

    def factory():
        import math

        def score(texts: list[str]):
            rows = []
            for t in texts:
                low = t.lower()
                counts = {"positive": sum(k in low for k in pos),
                          "negative": sum(k in low for k in neg), "neutral": 1}
                rows.append([math.log(counts[c]) if counts[c] else float("-inf") for c in order])
            return rows

        return score

    return factory


def onnx_model_factory(model: str | Broadcast, tokenizer: str | Broadcast, max_length: int = 128, batch_size: int = 32) -> ScorerFactory:
    """A sequence-classification model exported to ONNX, with a ``tokenizer.json``.

    Both are given as paths that every executor can read, or as broadcast file contents.  Texts
    are truncated to ``max_length`` tokens and scored in batches of ``batch_size``.
    """

    def factory():
        import numpy as np
        import onnxruntime as ort
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(tokenizer) if isinstance(tokenizer, str) else Tokenizer.from_str(tokenizer.value.decode())
        tok.enable_truncation(max_length)
        tok.enable_padding()
        options = ort.SessionOptions()
        # Spark runs a task on each core already.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        sess = ort.InferenceSession(model if isinstance(model, str) else model.value, options, providers=["CPUExecutionProvider"])
        inputs = {i.name for i in sess.get_inputs()}

        def score(texts: list[str]):
            out = []
            for start in range(0, len(texts), batch_size):
                enc = tok.encode_batch(texts[start:start + batch_size])
                # A batch of texts without tokens still needs one place for each.
                width = max(1, max(len(e.ids) for e in enc))
                padded = lambda values: np.array([list(v) + [0] * (width - len(v)) for v in values], dtype=np.int64)
                feed = {"input_ids": padded(e.ids for e in enc), "attention_mask": padded(e.attention_mask for e in enc)}
                if "token_type_ids" in inputs:
                    feed["token_type_ids"] = padded(e.type_ids for e in enc)
                out.extend(sess.run(None, {k: v for k, v in feed.items() if k in inputs})[0].tolist())
            return out

        return score

    return factory


def landed_model(files: DataFrame) -> tuple[ScorerFactory, list[str]]:
    """The model held in a table of ``file, content``, and the names of its outputs by position.

    The table holds one model: ``model.onnx``, ``tokenizer.json`` and ``config.json``, whose
    ``id2label`` names the outputs.  The files are broadcast, so executors need no shared
    folder, and each task loads the model once.
    """
    content = {r.file: bytes(r.content) for r in files.where(F.col("file").isin("model.onnx", "tokenizer.json", "config.json")).collect()}
    config = json.loads(content["config.json"])
    labels = [name for _, name in sorted((int(i), name) for i, name in config["id2label"].items())]
    context = files.sparkSession.sparkContext
    factory = onnx_model_factory(context.broadcast(content["model.onnx"]), context.broadcast(content["tokenizer.json"]),
                                 max_length=config.get("max_length", 128))
    return factory, labels


# --- totals -------------------------------------------------------------------

def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per ticker and UTC day: score sums, net label and the count of titled articles.

    Rows without a ticker or date are left out; untitled articles add to the
    sums but not to ``n_articles``.  A hash aggregate with a map-side partial step.
    """
    rows = scored.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    return rows.groupBy("ticker", utc_day("date").alias("date")).agg(
        F.coalesce(F.sum("finbert_positive"), F.lit(0.0)).alias("finbert_pos_sum"),
        F.coalesce(F.sum("finbert_negative"), F.lit(0.0)).alias("finbert_neg_sum"),
        F.coalesce(F.sum("finbert_neutral"), F.lit(0.0)).alias("finbert_neu_sum"),
        F.coalesce(F.sum("finbert_label"), F.lit(0)).cast("long").alias("finbert_label_sum"),
        F.count("title").alias("n_articles"),
    )


def rolling_sentiment(daily: DataFrame, spans=(5, 20)) -> DataFrame:
    """Trailing net sentiment and article counts over calendar spans ending at each day.

    A range frame on the day number, so days without a row count as nothing.
    """
    day = F.unix_date("date")
    cols = {}
    for n in spans:
        w = Window.partitionBy("ticker").orderBy(day).rangeBetween(-(n - 1), 0)
        cols[f"net_{n}d"] = F.sum("finbert_label_sum").over(w).cast("long")
        cols[f"n_articles_{n}d"] = F.sum("n_articles").over(w).cast("long")
    out = daily.select("ticker", "date", "finbert_label_sum", "n_articles").withColumns(cols)
    return out.select("ticker", "date", *[c for n in spans for c in (f"net_{n}d", f"n_articles_{n}d")])


def price_sentiment_panel(prices: DataFrame, daily: DataFrame) -> DataFrame:
    """Daily prices and labels with the same day's sentiment (NULL when there is none)."""
    sent = daily.select("ticker", "date", "finbert_label_sum", "n_articles",
                        "finbert_pos_sum", "finbert_neg_sum")
    return prices.select("ticker", "date", "adj_close", "ret_1d", "ret_fwd_1d").join(
        sent, ["ticker", "date"], "left")


def sentiment_return_correlation(panel: DataFrame, min_days: int = 3) -> DataFrame:
    """Pearson correlation of daily net sentiment and next-day return, per ticker.

    NULL with fewer than ``min_days`` days or when either series is constant.
    """
    rows = panel.where(F.col("finbert_label_sum").isNotNull() & F.col("ret_fwd_1d").isNotNull())
    x = F.col("finbert_label_sum").cast("double")
    y = F.col("ret_fwd_1d")
    agg = rows.groupBy("ticker").agg(
        F.count("*").alias("n_days"), F.corr(x, y).alias("_c"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    ok = (F.col("n_days") >= min_days) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_c")
    return agg.select("ticker", "n_days", F.when(ok, F.col("_c")).alias("corr"))


PANEL_FEATURES = ["adj_close", "ret_1d", "ret_fwd_1d", "ret_fwd_5d", "vol_20d", "sma_50", "sma_200",
                  "trend_50_200_up", "mom_20", "dd_60d", "vol_z_20"]


def feature_sentiment_panel(features: DataFrame, daily: DataFrame, spans=(5, 20),
                            columns=PANEL_FEATURES) -> DataFrame:
    """Per bar: chosen indicator columns, the day's sentiment, and trailing sentiment.

    Trailing sums cover the calendar days ``date - (n-1) .. date`` for each span
    ``n``, whether or not those days have bars.  Bars and daily sentiment rows are
    unioned and a range window per ticker sums the sentiment rows; no range join
    and no pairing of rows is needed.  The day's own values are NULL on a bar day
    without articles; trailing sums are 0 when the span has none.
    """
    bar_rows = features.select("ticker", "date", *columns, F.lit(True).alias("_bar"))
    sent_rows = daily.select("ticker", "date", "finbert_label_sum", "n_articles", F.lit(False).alias("_bar"))
    rows = bar_rows.unionByName(sent_rows, allowMissingColumns=True)
    day = F.unix_date("date")
    same = Window.partitionBy("ticker").orderBy(day).rangeBetween(0, 0)
    cols = {
        "_label_day": F.sum("finbert_label_sum").over(same),
        "_n_day": F.sum("n_articles").over(same),
        "_rows_day": F.count("finbert_label_sum").over(same),
    }
    for n in spans:
        w = Window.partitionBy("ticker").orderBy(day).rangeBetween(-(n - 1), 0)
        cols[f"net_{n}d"] = F.coalesce(F.sum("finbert_label_sum").over(w), F.lit(0)).cast("long")
        cols[f"n_articles_{n}d"] = F.coalesce(F.sum("n_articles").over(w), F.lit(0)).cast("long")
    out = rows.withColumns(cols).where("_bar")
    has_day = F.col("_rows_day") > 0
    return out.select(
        "ticker", "date", *columns,
        F.when(has_day, F.col("_label_day")).cast("long").alias("finbert_label_sum"),
        F.when(has_day, F.col("_n_day")).cast("long").alias("n_articles"),
        *[c for n in spans for c in (f"net_{n}d", f"n_articles_{n}d")],
    )
