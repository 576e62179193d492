"""marketlens: market-price and financial-news analytics as Spark DataFrame jobs.

The library turns landed daily bars, wide CSV price downloads and news search
responses into research tables: processed prices with returns, forward labels and
technical indicators, data-quality reports, a tagged and deduplicated article
table, per-article sentiment scores and daily sentiment totals per ticker.

Every operator is a plain ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; the jobs in :mod:`marketlens.plans` read the landed
tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
