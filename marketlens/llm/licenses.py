"""Licence notices in documents, by a paragraph classifier on word n-grams.

A multinomial logistic regression tells licence families, other licence wordings and plain
text apart.  Its features are the words and word pairs of the known notices, so a paragraph
without any of them is plain text by the intercepts alone.  A family is reported if its
probability passes a bar set on held-out examples and the paragraph holds enough word pairs
of one of that family's notices; else the paragraph is an ``unknown`` licence.

Notices are often wrapped, so a paragraph ends at a blank line or where a line ends a sentence, not
at every line.  The paragraphs of one licence that follow each other make one notice.

The weights are sparse, and from them follow the words without which no sum of weights can
outdo plain text.  Paragraphs that hold none of these words are settled by one pattern; only
the others are cut into words.

Everything runs as DataFrame and ML expressions inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import with_computed
from marketlens.llm.license_notices import NOTICES, OTHER, PLAIN_SPEECH, STANDARD
from marketlens.session import Staged

FAMILIES = sorted(NOTICES)
#: Classes of the model: plain text, other licence wordings, then the families.
PLAIN, UNKNOWN = 0, 1
#: Distinct texts, and then paragraphs of them, that stand for plain text in training: those of smallest hash.
PLAIN_SAMPLE = 3000
#: Share of held-out notices that the bar for a family lets pass.
PASS_RATE = 0.95
#: Share of held-out plain paragraphs that the bar for unknown licences keeps out.
PLAIN_RATE = 0.999
#: Paragraphs of one family this close are one notice: one between them, such as an address, may go unrecognised.
NOTICE_GAP = 2
#: Sampled paragraphs with these words may be notices, so none of them is taken for plain text in training.
LICENCE_SPEECH = r"(?i)licen[cs]e|copyright|rights reserved|public domain|redistribut|warrant|hereby granted"
#: Line ends that part paragraphs: after a sentence or a line too long to be wrapped, or before a line without letters and digits.
PARAGRAPH_END = r"\n(?:(?<=[.!?:;]\s?\n)|(?<=[^\n]{120}\n)|[^\p{L}\p{N}\n]*\n)"
#: Share of the word pairs of one of the family's notices that the paragraph must hold.
LEAST_OVERLAP = 0.5


@dataclass(frozen=True)
class LicenseModel:
    vocabulary: CountVectorizerModel
    regression: LogisticRegressionModel
    least_probability: float
    #: What a paragraph must reach that is not sure to be of a family.
    least_unknown: float
    #: Words of which every paragraph has one that the model takes for a licence.
    telling_words: list[str]
    #: Word pairs of each notice of the families, by class number.
    templates: dict[int, list[list[str]]]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                      F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def _with_terms(df: DataFrame) -> DataFrame:
    """Add ``pairs`` and ``terms`` (words and word pairs) of ``text``, each computed once."""
    df = with_computed(df, "words", _words(F.col("text")))
    df = with_computed(df, "pairs", _pairs(F.col("words")))
    return df.withColumn("terms", F.concat("words", "pairs")).drop("words")


def _telling_words(terms: list[str], common: list[str], regression: LogisticRegressionModel) -> list[str]:
    """Words without which no class can outweigh plain text, whatever else a paragraph holds.

    The words in ``common``, most frequent first, are let off for as long as all terms made of
    them together cannot tip the balance; every other word with a part in it is telling.
    """
    weights, base = regression.coefficientMatrix.toArray().tolist(), regression.interceptVector.toArray().tolist()
    gains = [{t: w - p for t, w, p in zip(terms, row, weights[PLAIN]) if w > p} for row in weights]

    def harmless(words: set[str]) -> bool:
        return all(base[k] - base[PLAIN] + sum(g for t, g in gains[k].items() if words.issuperset(t.split(" "))) < 0
                   for k in range(PLAIN + 1, len(weights)))

    let_off: set[str] = set()
    for word in common:
        if harmless(let_off | {word}):
            let_off.add(word)
    return sorted({w for g in gains for t in g for w in t.split(" ")} - let_off)


def _holds_word(text: Column, words: list[str]) -> Column:
    # Grouped by first letter, so that most places in a text fail after one comparison for each letter.
    by_letter = [f"{a}(?:{'|'.join(w[1:] for w in ws)})" for a, ws in groupby(sorted(words), key=lambda w: w[0])]
    return F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(by_letter)})(?![a-z0-9])") if words else F.lit(False)


def _notices(spark: SparkSession) -> DataFrame:
    """The known notices, and plain speech like them, with their class number."""
    rows = [(PLAIN, t) for t in PLAIN_SPEECH] + [(UNKNOWN, t) for t in OTHER] + [
        (2 + i, t) for i, f in enumerate(FAMILIES) for t in NOTICES[f] + STANDARD.get(f, [])]
    return (spark.range(1).select(F.explode(F.array(*[F.struct(F.lit(float(k)).alias("label"), F.lit(t).alias("text")) for k, t in rows])).alias("r"))
            .select("r.*"))


def _paragraphs(docs: DataFrame, *columns: Column, text_col: str) -> DataFrame:
    """Paragraphs that hold a letter or digit, numbered from 0."""
    parts = F.filter(F.split(text_col, PARAGRAPH_END), lambda p: p.rlike(r"[\p{L}\p{N}]"))
    return docs.select(*columns, F.posexplode(parts).alias("paragraph_no", "text"))


def fit_licenses(docs: DataFrame, text_col: str = "text") -> LicenseModel:
    """Train on the notices, in whole and cut short, against a bounded sample of paragraphs.

    The bar for a family is the probability among all licences that ``PASS_RATE`` of the held-out notices reach
    in a model trained without them; that for unknown licences is what all but
    a few held-out plain paragraphs stay below.
    """
    spark = docs.sparkSession
    notices = _notices(spark)
    words = F.split("text", " ")
    # Variants of a notice: without its first words, without its last ones, or after or before plain speech.
    number = F.col("variant")
    speech = F.element_at(F.array(*map(F.lit, PLAIN_SPEECH)), (F.pmod(F.xxhash64("text", "variant"), F.lit(len(PLAIN_SPEECH))) + 1).cast("int"))
    shorter = (F.when(number < 4, F.slice(words, (F.least(number, F.floor(F.size(words) / 4)) + 1).cast("int"), F.size(words)))
               .otherwise(F.slice(words, 1, F.greatest(F.ceil(F.size(words) * (12 - number) / 8), F.lit(3)).cast("int"))))
    variants = notices.select("label", "text", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("variant")).select(
        "label", F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), F.when(number < 8, F.array_join(shorter, " ")).when(number < 10, F.concat_ws(" ", speech, "text"))
        .otherwise(F.concat_ws(" ", "text", speech)).alias("text"))
    by_family = (_with_terms(notices.where(F.col("label") >= UNKNOWN)).groupBy(F.col("label").cast("int"))
                 .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))), F.collect_list(F.array_distinct("pairs"))).collect())
    known = sorted({t for _, terms, _ in by_family for t in terms})
    content = F.xxhash64(F.col(text_col))
    # Only hashes are sorted to find the texts of the sample.
    last = docs.select(content.alias("h")).where(F.col(text_col).isNotNull()).distinct().orderBy("h").limit(PLAIN_SAMPLE).agg(F.max("h")).first()[0]
    plain = (_with_terms(_paragraphs(docs.where(content <= F.lit(last)), text_col=text_col).select("text").distinct()
                         .orderBy(F.xxhash64("text"), "text").limit(PLAIN_SAMPLE))
             # A notice among them would teach the wrong class.
             .where(~F.col("text").rlike(LICENCE_SPEECH))
             .select(F.lit(float(PLAIN)).alias("label"), F.pmod(F.xxhash64("text"), F.lit(4)).alias("part"), "text"))
    vocabulary = CountVectorizerModel.from_vocabulary(known, inputCol="terms", outputCol="features")
    vocabulary.setBinary(True)
    # A few thousand rows: one partition saves a task for each other one in every iteration.
    examples = Staged(vocabulary.transform(_with_terms(variants.unionByName(plain))).drop("pairs").repartition(1), "licence_examples").df
    regression = LogisticRegression(regParam=1e-3, elasticNetParam=1.0, maxIter=60, family="multinomial", predictionCol="", rawPredictionCol="")
    # Whole notices are held out: variants of one would vouch for each other.
    held_out = F.col("part") == 1
    trial = regression.fit(examples.where(~held_out))
    own = F.element_at(vector_to_array("probability"), (F.col("label") + 1).cast("int"))
    bar = (trial.transform(examples.where(held_out & (F.col("label") > UNKNOWN)))
           .agg(F.percentile(own / (1 - vector_to_array("probability")[PLAIN]), F.lit(1 - PASS_RATE))).first()[0])
    plain_bar = (trial.transform(examples.where(held_out & (F.col("label") == PLAIN)))
                 .agg(F.percentile(1 - own, F.lit(PLAIN_RATE))).first()[0])
    fitted = regression.fit(examples)
    common = [r[0] for r in examples.where(F.col("label") == PLAIN).select(F.explode(F.array_intersect("terms", F.array(*[F.lit(t) for t in known if " " not in t]))).alias("t"))
              .groupBy("t").count().orderBy(F.desc("count"), "t").collect()]
    return LicenseModel(vocabulary, fitted, float(bar), float(plain_bar or 0), _telling_words(known, common, fitted),
                        {k: pairs for k, _, pairs in by_family if k > UNKNOWN})


def _joined(paragraphs: DataFrame) -> DataFrame:
    """One row for each run of neighbouring paragraphs of one family."""
    in_order = Window.partitionBy("row_key").orderBy("paragraph_no")
    # Repeated rows have the same key.
    once = paragraphs.dropDuplicates(["row_key", "paragraph_no"])
    far = F.col("paragraph_no") - F.lag("paragraph_no", 1, -1).over(in_order) > NOTICE_GAP
    groups = once.withColumn("far", far.cast("int")).withColumn("place", F.sum("far").over(in_order))
    at_place = Window.partitionBy("row_key", "place").orderBy("paragraph_no")
    known = F.nullif(F.col("family"), F.lit("unknown"))
    before = F.last(known, ignorenulls=True).over(at_place)
    after = F.first(known, ignorenulls=True).over(at_place.rowsBetween(0, Window.unboundedFollowing))
    named = groups.withColumn("family", F.coalesce(before, after, F.lit("unknown")))
    begins = F.coalesce(F.lag("family").over(at_place) != F.col("family"), F.lit(True))
    runs = named.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    texts = F.array_sort(F.collect_list(F.struct("paragraph_no", "text")))
    return runs.groupBy("row_key", "run").agg(
        F.min("paragraph_no").alias("paragraph_no"), F.first("family").alias("family"), F.max("probability").alias("probability"),
        F.max("overlap").alias("overlap"), F.array_join(texts["text"], "\n").alias("text"))


def license_paragraphs(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns ``doc_id, families, notices`` for each row: the licence families found, in
    order, ``unknown`` among them, and each notice with the number of its first paragraph, family,
    probability among all licences, best overlap with one of the family's notices, and text.  Unknown wording right beside a
    family's notice is part of it, as "All rights reserved" often is.  Both are empty for documents without notices, and for
    NULL or empty texts.  Repeated rows get the same answer each; rows without an id are kept.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    paragraphs = _paragraphs(docs, key.alias("row_key"), text_col=text_col)
    terms = _with_terms(paragraphs.where(_holds_word(F.col("text"), model.telling_words)))
    scored = model.regression.transform(model.vocabulary.transform(terms))
    # The generator keeps the probabilities from being computed again for each use.
    scored = scored.select("row_key", "paragraph_no", "text", "pairs", F.explode(F.array(vector_to_array("probability"))).alias("p"))
    found = scored.withColumn("best", F.array_position("p", F.array_max("p")) - 1).where(F.col("best") != PLAIN)
    # A share of the notice, so that neither the words around it nor the paragraph's length hide it.
    templates = F.create_map(*[x for k, notices in model.templates.items() for x in (
        F.lit(k).cast("long"), F.array(*[F.array(*map(F.lit, pairs)) for pairs in notices]))])
    shares = F.transform(F.element_at(templates, F.col("best")), lambda t: F.size(F.array_intersect(t, F.col("pairs"))) / F.size(t))
    notice = found.select("row_key", "paragraph_no", "text", "best", (1 - F.col("p")[PLAIN]).alias("licence"),
                          # Among licences only: words around a notice speak for plain text, not for another family.
                          (F.array_max("p") / (1 - F.col("p")[PLAIN])).alias("probability"),
                          F.coalesce(F.array_max(shares), F.lit(0.0)).alias("overlap"))
    sure = (F.col("best") > UNKNOWN) & (F.col("probability") >= model.least_probability) & (F.col("overlap") >= LEAST_OVERLAP)
    names = F.array(*[F.lit(f) for f in ["plain", "unknown", *FAMILIES]])
    notice = notice.withColumn("family", F.when(sure, F.element_at(names, (F.col("best") + 1).cast("int"))).otherwise("unknown"))
    notice = _joined(notice.where((F.col("family") != "unknown") | (F.col("licence") >= model.least_unknown)))
    by_row = notice.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("paragraph_no", "family", "probability", "overlap", "text"))).alias("notices"))
    none = F.array().cast(by_row.schema["notices"].dataType)
    return (docs.select(F.col(id_col).alias("doc_id"), key.alias("row_key")).join(by_row, "row_key", "left")
            .withColumn("notices", F.coalesce("notices", none))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices"))
