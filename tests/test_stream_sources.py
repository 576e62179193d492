"""Streams read tables that are stored as a folder of part files."""

import os

import pytest

from marketlens.plans import bars
from marketlens.sources.tables import table_path
from marketlens.streaming import bars_stream_returns


def test_stream_over_part_files_equals_batch(spark, data_root, scratch):
    landed = spark.read.parquet(table_path(os.path.join(data_root, "sf0.001"), "daily_bars"))
    landed.repartition(3).write.parquet(table_path(scratch, "daily_bars"))
    streamed, batch = bars_stream_returns(spark, scratch), bars.daily_returns(spark, scratch)
    assert streamed.count() == batch.count() > 0


def test_stream_without_a_table_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        bars_stream_returns(spark, scratch)
