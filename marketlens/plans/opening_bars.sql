-- The latest version of each bar of the feed.
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) AS rn
    FROM daily_bars) v
  WHERE rn = 1
),
bars AS (
  SELECT ticker, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    ingested_at
  FROM latest
)
