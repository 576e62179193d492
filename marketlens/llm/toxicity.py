"""Severity of abusive language by ordinal regression on sparse text features.

One weight vector is shared by all grades; ordered thresholds cut its score into
cumulative probabilities ``P(grade > k) = sigmoid(score - threshold[k])``, whose sum
is the expected severity.  Features are a text's words and the words' first four and
six bytes, which carry over to inflected and misspelt forms.

The labels hold only a toxic flag.  Grades 1 to 3 of the toxic ones come from how
many words they hold that hardly occur in clean texts, in thirds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.words import Words, bound_batches, mix, slices, span_hashes

#: Most labelled texts used to fit the model: toxic and clean ones.
SAMPLE = (3000, 9000)
GRADES = 3
#: A feature is kept if it tells the classes apart by as many standard errors.
LEAST_Z = 4.0
L1 = 2e-4
STEPS = 400


@dataclass(frozen=True)
class SeverityModel:
    """``features`` (sorted hashes), their ``weights`` and the rising ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, score: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each score (rows) and ``k`` (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every feature occurrence of the texts: words, then their beginnings."""
    words = Words(data, bounds)
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    rows, hashes = [words.row], [words.hash]
    for length in (4, 6):
        long = np.flatnonzero(words.end - words.start > length)
        start = words.start[long]
        rows.append(words.row[long])
        hashes.append(mix(span_hashes(lowered, start, start + length) + np.uint64(length)))
    return np.concatenate(rows), np.concatenate(hashes)


def known_features(row: np.ndarray, hashes: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and index of each of ``features`` that occurs in a row, once however often it does."""
    if not len(features):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    pair = np.unique(row[hit] * len(features) + at[hit])
    return pair // len(features), pair % len(features)


def _sampled_features(docs: DataFrame, labels: DataFrame, sample: tuple[int, int], id_col: str, text_col: str) -> list:
    """Toxic flag and feature hashes of a bounded sample, the same for the same labels."""
    flags = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = None
    for toxic, most in ((1, sample[0]), (0, sample[1])):
        part = flags.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # At most sum(sample) ids, so the texts need no shuffle.
    texts = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def featurize(batches):
        for batch, data, bounds in slices(batches, "text"):
            row, hashes = text_features(data, bounds)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(1, len(bounds) - 1))
            parts = [np.unique(part).tobytes() for part in np.split(hashes[order], cuts)]
            yield pa.record_batch([batch.column("toxic").cast(pa.int32()), pa.array(parts, pa.binary())], ["toxic", "features"])

    return bound_batches(texts).mapInArrow(featurize, "toxic int, features binary").orderBy("toxic", F.crc32("features")).collect()


def fit_severity(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE,
                 id_col: str = "doc_id", text_col: str = "text") -> SeverityModel:
    """Fit the model on at most ``sample`` (toxic, clean) labelled texts.

    ``labels`` holds ``doc_id, toxic``; rows with a NULL in either are left out, and a
    document labelled both ways counts as toxic.  Without examples of both classes the
    model grades every text 0.
    """
    rows = _sampled_features(docs, labels, sample, id_col, text_col)
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    sets = [np.frombuffer(r.features, dtype=np.uint64) for r in rows]
    del rows
    if toxic.all() or not toxic.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES, 50.0))

    # Keep the features that tell the classes apart; each text has a feature once.
    (names1, in1), (names0, in0) = (np.unique(np.concatenate([s for s, t in zip(sets, toxic) if t == side]), return_counts=True)
                                    for side in (True, False))
    names = np.union1d(names1, names0)
    counts = np.zeros((2, len(names)))
    counts[1, np.searchsorted(names, names1)], counts[0, np.searchsorted(names, names0)] = in1, in0
    n1, n0 = toxic.sum(), (~toxic).sum()
    share = counts.sum(0) / len(toxic)
    z = (counts[1] / n1 - counts[0] / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-12)
    kept = np.abs(z) >= LEAST_Z
    telling = ((counts[1] >= 9 * (counts[0] * n1 / n0)) & (z > 0))[kept]
    names = names[kept]
    own = [np.flatnonzero(np.isin(names, s, assume_unique=True)) for s in sets]
    doc, at = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate(own)

    hits = np.bincount(doc[telling[at]], minlength=len(own))
    cuts = np.quantile(hits[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + np.searchsorted(cuts, hits, "left"), 0)
    weights, thresholds = _fit_cumulative(doc, at, grade, len(names))
    return SeverityModel(names, weights, thresholds)


def _fit_cumulative(doc: np.ndarray, at: np.ndarray, grade: np.ndarray, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Proximal Adam on the cumulative logistic loss; the gaps between thresholds stay positive."""
    n = len(grade)
    above = grade[:, None] > np.arange(GRADES)[None, :]
    rates = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    start = np.log(1 / rates - 1)
    # First threshold, then the logarithms of the gaps.
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1:])
        thresholds = params[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(doc, weights=w[at], minlength=n)
        p = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -50, 50)))
        # P(grade = k) is the difference of neighbouring cumulative probabilities.
        edge = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        slope = edge * (1 - edge)
        rows = np.arange(n)
        own = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        d_score = -(slope[rows, grade] - slope[rows, grade + 1]) / own / n
        d_edge = np.zeros_like(edge)
        d_edge[rows, grade] += slope[rows, grade] / own / n
        d_edge[rows, grade + 1] -= slope[rows, grade + 1] / own / n
        d_thresholds = d_edge[:, 1:-1].sum(0)
        later = np.cumsum(d_thresholds[::-1])[::-1]
        gradient = np.concatenate([np.bincount(at, weights=d_score[doc], minlength=n_features), later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        rate = 0.05 / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        params = params - rate * mean / (1 - 0.9 ** step)
        shrunk = np.abs(params[:n_features]) - L1 * np.minimum(rate[:n_features], 50)
        params[:n_features] = np.sign(params[:n_features]) * np.maximum(shrunk, 0)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0], np.cumsum(gaps)])


def severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_severity`` (0 to 3), ``severity_grade`` and ``toxic`` to every row.

    ``severity_grade`` is the number of thresholds that the text more likely than not
    exceeds; ``toxic`` is true from grade 1.  NULL and empty texts are graded by the
    thresholds alone, which makes them clean.  Columns that already have these names
    are replaced; all other columns and repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ("expected_severity", "severity_grade", "toxic")
    kept = docs.drop(*added)
    schema = T.StructType([*kept.schema.fields, T.StructField("expected_severity", T.DoubleType()),
                           T.StructField("severity_grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())])

    def grade(batches):
        own = shared.value
        used = own.weights != 0
        features, weights = own.features[used], own.weights[used]
        for batch, data, bounds in slices(batches, text_col):
            row, at = known_features(*text_features(data, bounds), features)
            score = np.bincount(row, weights=weights[at], minlength=len(bounds) - 1)
            above = own.exceeds(score)
            grades = (above >= 0.5).sum(1)
            yield pa.record_batch([*batch.columns, pa.array(above.sum(1)), pa.array(grades, pa.int32()), pa.array(grades > 0)],
                                  schema.names)

    return bound_batches(kept).mapInArrow(grade, schema)
