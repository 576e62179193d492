"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``; its result is written and read again as the
next one's ``docs``.  All but the last return the columns of ``documents``, whatever these are
called besides ``doc_id`` and ``text``.  Missing texts count as empty: they are neither toxic nor
contaminated and have no lines, but of several texts without words one is left.  Empty tables
pass as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from marketlens.llm.components import one_of_each
from marketlens.session import Staged
from marketlens.sources.tables import table_path


def _set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with plain names for the columns beside id, text and length, and a function that gives them back.

    So no column of the table can clash with one that an operator adds.
    """
    plain = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    return docs.withColumnsRenamed(plain), lambda out: out.select(*[F.col(plain.get(c, c)).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents graded as toxic by a model fitted on the labelled ones."""
    model = toxicity.fit_severity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    own, named = _set_aside(docs)
    return named(toxicity.severity(own, model).where("NOT toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that earlier ones repeat, and documents of which nothing is left."""
    own, named = _set_aside(docs)
    out = line_dedup.deduplicate_lines(own)
    changed = F.col("n_removed") > 0
    out = out.where(~changed | F.col("text").rlike("\\S"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return named(out)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and one row of it if it was delivered again."""
    docs, named = _set_aside(docs)
    classes = near_duplicates.near_duplicates(docs).where("NOT kept").select("content", F.col("doc_id").alias("gone_id"))
    same = (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("content")) & F.col("doc_id").eqNullSafe(F.col("gone_id"))
    kept = docs.join(classes, same, "left_anti").withColumn("near_duplicate_key", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    return one_of_each(Staged(kept, "kept_documents").df, "near_duplicate_key").transform(named)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = Staged(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}").df
    return docs
