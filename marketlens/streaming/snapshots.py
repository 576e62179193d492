"""Maintained tables whose changes cost what they touch, not what the table holds.

Every change is a numbered version folder.  A version counts only once its Spark write has
committed (``_SUCCESS``), so a writer that dies half-way leaves nothing a reader would
see; the next attempt writes the same version number again.  Writing version ``n`` only
ever reads versions below ``n``, which makes a replayed micro-batch idempotent.

* :class:`BucketTable` deals its rows into buckets by a key and writes the touched buckets anew.
* :class:`ChangeLog` only appends; rows are resolved when read, and compaction keeps that cheap.

Old versions are kept; removing them is a retention decision for the owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.storage import committed_versions, list_dirs, path_exists, version_name


class Versions:
    """Numbered folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/{version_name(version)}"

    def has(self, version: int) -> bool:
        return path_exists(self.spark, self.path(version))

    def numbers(self) -> list[int]:
        return committed_versions(self.spark, self.root)

    def next_version(self) -> int:
        return max(self.numbers(), default=0) + 1

    def load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


class BucketTable(Versions):
    """Rows in buckets by ``key``; a version holds the buckets that it changed, in full."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str = "ticker", buckets: int = 64):
        super().__init__(spark, root, schema)
        self.key, self.buckets = key, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most ``buckets`` numbers."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The newest content of all or the given buckets, as of the versions below ``before``."""
        found: dict[str, str] = {}
        for version in reversed(self.numbers()):
            if before is None or version < before:
                for name in list_dirs(self.spark, self.path(version)):
                    found.setdefault(name, f"{self.path(version)}/{name}")
        wanted = None if buckets is None else {f"bucket={b}" for b in buckets}
        return self.load([path for name, path in sorted(found.items()) if wanted is None or name in wanted])

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows``, which hold every touched bucket in full, as ``version``."""
        (rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(self.path(version)))


class ChangeLog:
    """Appended changes; ``resolve`` turns any pile of them into the current rows.

    ``resolve`` must not care whether some of its rows are resolved already.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, resolve: Callable[[DataFrame], DataFrame]):
        self.changes = Versions(spark, f"{root}/changes", schema)
        self.compacted = Versions(spark, f"{root}/compacted", schema)
        self.resolve = resolve

    def append(self, rows: DataFrame, version: int) -> None:
        """Write one change; a committed ``version`` is left as it is."""
        if not self.changes.has(version):
            rows.select(*self.changes.schema.fieldNames()).write.mode("overwrite").parquet(self.changes.path(version))

    def read(self) -> DataFrame:
        base = max(self.compacted.numbers(), default=0)
        later = [self.changes.path(v) for v in self.changes.numbers() if v > base]
        return self.resolve(self.changes.load(([self.compacted.path(base)] if base else []) + later))

    def compact(self) -> None:
        """Write the current rows once, so that readers need not go through older changes again."""
        last = max(self.changes.numbers(), default=0)
        if last and not self.compacted.has(last):
            self.read().select(*self.changes.schema.fieldNames()).write.mode("overwrite").parquet(self.compacted.path(last))
