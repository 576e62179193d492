"""Saving and loading tables: processed prices, article CSV files, versioned snapshots.

Saved tables live in folders given by the caller.  Every write replaces the
folder's earlier content (Spark's overwrite commit); readers always pass the
declared schema so nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import NEWS, PROCESSED_PRICES
from marketlens.session import Staged

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a completed Spark write (its ``_SUCCESS`` marker)."""
    fs, jpath = _hadoop_fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


# --- processed prices -------------------------------------------------------

def save_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a table as Parquet (default) or as CSV with a header line, replacing ``path``.

    Rows are sorted by ticker and date within each output file, which keeps
    per-ticker reads and min/max statistics tight.  Where ``path`` already holds a
    table, the new rows are computed in full before it is touched, so a failing
    build leaves it as it was.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")
    staged = Staged(df, "replacement") if path_exists(df.sparkSession, path) else None
    df = staged.df if staged else df
    out = df.sortWithinPartitions(*[c for c in ("ticker", "date") if c in df.columns])
    writer = out.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        (writer.option("header", True).option("dateFormat", DATE_FORMAT)
         .option("timestampFormat", TS_FORMAT).csv(path))
    if staged:
        staged.release()  # not after a failed write: the complete rows are still there


def read_saved(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType = PROCESSED_PRICES) -> DataFrame:
    """Read a table saved by :func:`save_table` with its declared schema (dates parsed)."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("dateFormat", DATE_FORMAT)
                .option("timestampFormat", TS_FORMAT).csv(path))
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


# --- article CSV -------------------------------------------------------------

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
    # NULL is written as a NUL character, so an empty string ("") stays distinct
    # from a missing value when the file is read back.
    "nullValue": "\u0000",
}


def write_news_csv(news: DataFrame, path: str, schema: T.StructType = NEWS) -> None:
    """Save the article table, in the columns of ``schema``, as CSV with a header line, replacing ``path``.

    Text is quoted RFC-4180 style (commas, quotes, tabs and newlines survive),
    leading and trailing blanks are kept, NULL is written as a NUL character so
    that it stays distinct from an empty string, timestamps keep microseconds and an offset, and
    the keyword array is written as JSON text.
    """
    out = news.select(*[F.to_json(c).alias(c) if c == "relevant_keywords" else F.col(c) for c in schema.fieldNames()])
    writer = out.write.mode("overwrite")
    for k, v in _CSV_TEXT_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_news_csv(spark: SparkSession, path: str, null_marker: str = "\u0000", schema: T.StructType = NEWS) -> DataFrame:
    """Read an article CSV written by :func:`write_news_csv` back into its ``schema``.

    Files written by other tools usually leave missing values empty; read those
    with ``null_marker=""`` (empty fields, quoted or not, then read as NULL).
    Keyword lists written as a Python list (``['a', 'b']``) are also accepted:
    the JSON reader is told to allow single quotes.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "relevant_keywords" else f.dataType)
        for f in schema.fields
    ])
    reader = spark.read.schema(text_schema)
    for k, v in {**_CSV_TEXT_OPTIONS, "nullValue": null_marker}.items():
        reader = reader.option(k, v)
    raw = reader.csv(path)
    tags = F.from_json("relevant_keywords", T.ArrayType(T.StringType()), {"allowSingleQuotes": "true"})
    return raw.select(*[tags.alias(c) if c == "relevant_keywords" else F.col(c) for c in schema.fieldNames()])


# --- versioned snapshots ------------------------------------------------------

_VERSION = re.compile(r"^v(\d{12})$")


def version_name(n: int) -> str:
    return f"v{n:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the snapshot versions under ``root`` whose write completed."""
    out = []
    for name in list_dirs(spark, root):
        m = _VERSION.match(name)
        if m and path_exists(spark, f"{root}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)
