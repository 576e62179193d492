"""Run one job over a folder of landed tables and save its result as Parquet.

    python -m marketlens technical_features /data/landed /data/out/features
    python -m marketlens --list
"""

from __future__ import annotations

import argparse
import sys

from marketlens import streaming
from marketlens.plans import bars, news, prices, research

JOBS = {
    "technical_features": bars.technical_features,
    "features_window_slice": bars.features_window_slice,
    "latest_features_snapshot": bars.latest_features_snapshot,
    "trend_crossings": bars.trend_crossings,
    "daily_returns": bars.daily_returns,
    "forward_returns": bars.forward_returns,
    "rolling_volatility": bars.rolling_volatility,
    "moving_averages": bars.moving_averages,
    "momentum": bars.momentum,
    "volume_stats": bars.volume_stats,
    "price_channel": bars.price_channel,
    "prices_wide_pivot": bars.prices_wide_pivot,
    "cumulative_growth": bars.cumulative_growth_job,
    "latest_bar_per_ticker": bars.latest_bar_per_ticker,
    "price_universe_scan": bars.price_universe,
    "processed_prices": prices.processed_prices,
    "processed_prices_long": prices.processed_prices_long,
    "wide_csv_read": prices.wide_csv_read,
    "qc_duplicate_keys": prices.qc_duplicate_keys,
    "qc_missing_values": prices.qc_missing_values,
    "qc_calendar_gaps": prices.qc_calendar_gaps,
    "price_coverage_summary": prices.price_coverage_summary,
    "bar_restatements": prices.bar_restatements,
    "return_histogram": prices.return_histogram,
    "approx_return_quantiles": prices.approx_return_quantiles,
    "news_universe": news.news_universe,
    "news_universe_slice": news.news_universe_slice,
    "news_response_errors": news.news_response_errors,
    "news_fetch_summary": news.news_fetch_summary,
    "keyword_counts": news.keyword_counts_job,
    "top_keywords": news.top_keywords_job,
    "media_article_counts": news.media_article_counts,
    "news_headline_revisions": news.news_headline_revisions,
    "stale_articles": news.stale_articles_job,
    "lexicon_sentiment_score": news.lexicon_sentiment_score,
    "daily_sentiment": news.daily_sentiment_job,
    "sentiment_rolling": news.sentiment_rolling,
    "sentiment_scoring_job": news.sentiment_scoring_job,
    "price_sentiment_panel": news.price_sentiment_panel_job,
    "sentiment_forward_return_corr": news.sentiment_forward_return_corr,
    "feature_sentiment_panel": news.feature_sentiment_panel,
    "price_bars_upsert": streaming.price_bars_upsert,
    "bars_stream_returns": streaming.bars_stream_returns,
    "news_stream_ingest": streaming.news_stream_ingest,
    "daily_sentiment_stream": streaming.daily_sentiment_stream,
    "processed_prices_write": prices.processed_prices_write,
    "processed_prices_load": prices.processed_prices_load,
    "drop_empty_dates": prices.drop_empty_dates,
    "prices_normalize": prices.prices_normalize_job,
    "wide_csv_write": prices.wide_csv_write,
    "news_response_flatten": news.news_response_flatten,
    "news_query_plan": news.news_query_plan,
    "news_keyword_tags": news.news_keyword_tags,
    "news_union_dedup": news.news_union_dedup,
    "news_csv_roundtrip": news.news_csv_roundtrip,
    "approx_distinct_links": news.approx_distinct_links,
    "news_sentiment_score": news.news_sentiment_score,
    "ticker_series": bars.ticker_series,
    "trend_flags": bars.trend_flags,
    "rolling_drawdown": bars.rolling_drawdown,
    "dollar_volume": bars.dollar_volume,
    "sentiment_model_scores": news.sentiment_model_scores,
    "bar_gap_fill_panel": research.bar_gap_fill_panel,
    "price_source_reconciliation": prices.price_source_reconciliation,
    "forward_return_model": research.forward_return_model,
    "signal_backtest": research.signal_backtest,
    "news_event_study": research.news_event_study,
    "risk_weighted_positions": research.risk_weighted_positions,
    "news_refetch_plan": news.news_refetch_plan,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="output folder (Parquet, replaced if present)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    from marketlens.session import build_session

    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
