-- One row per (ticker, date): the latest delivery, values as delivered.
SELECT ticker, date, open, high, low, close, adj_close, volume, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) AS rn FROM daily_bars) v
WHERE rn = 1
