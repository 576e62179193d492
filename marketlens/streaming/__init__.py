"""Continuously maintained tables: bar upserts, streamed returns, streamed articles.

All of them keep their state as numbered changes next to the streaming checkpoint, so a
restarted query resumes from its last committed micro-batch, re-running a batch
writes the same change again, and a small batch writes little however large the table is.
"""

from marketlens.streaming.bars import bars_stream_returns, price_bars_upsert
from marketlens.streaming.news import daily_sentiment_stream, news_stream_ingest

__all__ = ["bars_stream_returns", "daily_sentiment_stream", "news_stream_ingest",
           "price_bars_upsert"]
