"""Distributions of daily returns: equal-width histograms and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.windows import whole


def return_histogram(returns: DataFrame, bins: int = 50, value: str = "ret_1d") -> DataFrame:
    """Equal-width bins of each ticker's non-null returns, with counts of non-empty bins.

    ``lo``/``hi`` are the ticker's min and max (widened by 0.5 each way when equal);
    ``bin = min(bins, 1 + floor((x - lo) / w))`` with ``w = (hi - lo) / bins``, so
    the maximum falls in the last bin.  The bounds are window aggregates over the
    ticker's partition, so they reuse the returns' own exchange; the counting is
    a hash aggregate with a map-side partial step.
    """
    x = F.col(value)
    r = returns.where(x.isNotNull()).select("ticker", x.alias("_x"))
    r = r.withColumns({"_min": F.min("_x").over(whole()), "_max": F.max("_x").over(whole())})
    same = F.col("_min") == F.col("_max")
    r = r.withColumns({
        "_lo": F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_hi": F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    r = r.withColumn("bin", F.least(F.lit(bins), 1 + F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))).cast("int"))
    counts = r.groupBy("ticker", "bin").agg(F.count("*").alias("n"), F.first("_lo").alias("_lo"),
                                            F.first("_w").alias("_w"))
    return counts.select(
        "ticker", "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
        "n",
    )


QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def return_quantiles(returns: DataFrame, quantiles=QUANTILES, value: str = "ret_1d",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per ticker with an exact count.

    ``percentile_approx`` keeps a mergeable sketch per ticker (partial aggregation
    map-side) and returns actual data values whose rank is within ``n/accuracy``
    of the target.
    """
    x = F.col(value)
    r = returns.where(x.isNotNull())
    agg = r.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.percentile_approx(x, list(quantiles), accuracy).alias("_q"),
    )
    names = ["q" + f"{int(round(q * 100)):02d}" for q in quantiles]
    return agg.select("ticker", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
