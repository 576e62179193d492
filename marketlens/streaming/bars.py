"""A maintained bar table (latest delivery wins) and streamed daily returns.

``price_bars_upsert`` merges batches of landed bars into a table keyed by
``(ticker, date)``; the version with the latest ``ingested_at`` wins, so the
result does not depend on how the feed is split into batches or in which order
they arrive, and re-applying a batch changes nothing.

``bars_stream_returns`` reads landed bar files as a stream.  Each micro-batch
is upserted into the bar table, and returns are recomputed for the buckets of tickers that the
batch touched (over their whole, calendar-bounded history), so a late or
corrected bar updates its own row and the next row of its ticker.  Other buckets are
neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.returns import add_daily_returns, add_price_helpers
from marketlens.schemas import DAILY_BARS
from marketlens.session import work_dir
from marketlens.sources.bars import latest_bars
from marketlens.sources.tables import read_table, stream_source
from marketlens.streaming.snapshots import BucketTable

RETURNS = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("adj_close", T.DoubleType()), T.StructField("ret_1d", T.DoubleType()),
    T.StructField("log_ret_1d", T.DoubleType()),
])


class BarTable(BucketTable):
    """Bars keyed by ``(ticker, date)``, in buckets of tickers."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, DAILY_BARS)

    def upsert(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge ``batch`` with the buckets that it touches and write these as ``version``.

        Values are kept as delivered (NaN included).  Returns the version written;
        an already committed ``version`` is left as it is.
        """
        version = self.next_version() if version is None else version
        if not self.has(version):
            batch = batch.select(*DAILY_BARS.fieldNames())
            base = self.read(before=version, buckets=self.touched(batch))
            self.write(latest_bars(base.unionByName(batch), keep_nan=True), version)
        return version


def price_bars_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the landed bar feed to a maintained table in two arrival batches.

    The later arrivals are applied first and the earlier ones second, then the
    later batch once more; the table ends the same as after one batch in order.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    table = BarTable(spark, root or work_dir(spark, "price_bars"))
    lo, hi = bars.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if lo is None:
        return table.read()
    cut = lo + (hi - lo) / 2
    early = bars.where(F.col("ingested_at") <= F.lit(cut))
    late = bars.where(F.col("ingested_at") > F.lit(cut))
    for batch in (late, early, late):
        table.upsert(batch)
    return table.read()


def _returns_for(bars: DataFrame) -> DataFrame:
    resolved = latest_bars(bars)
    out = add_daily_returns(add_price_helpers(resolved))
    return out.select(*RETURNS.fieldNames())


def stream_bar_returns(spark: SparkSession, source_dir: str, state_dir: str,
                       file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Run the returns stream over ``source_dir`` until all landed files are processed.

    Progress lives in ``<state_dir>/checkpoint``; the versions of the bar table and the
    returns table are numbered by micro-batch, so a restart neither
    loses nor repeats bars.  Returns the current returns table.
    """
    bar_table = BarTable(spark, f"{state_dir}/bars")
    ret_table = BucketTable(spark, f"{state_dir}/returns", RETURNS)
    reader = spark.readStream.schema(DAILY_BARS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if ret_table.has(version):
            return
        bar_table.upsert(batch, version)
        bars_now = bar_table.read(before=version + 1, buckets=bar_table.touched(batch))
        ret_table.write(_returns_for(bars_now), version)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ret_table.read()


def bars_stream_returns(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily returns kept current from the landed bar feed read as a stream."""
    folder, pattern = stream_source(spark, data_dir, "daily_bars")
    return stream_bar_returns(spark, folder, state_dir or work_dir(spark, "bars_stream"), file_glob=pattern)
