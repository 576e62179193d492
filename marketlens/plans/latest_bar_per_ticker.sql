-- Each ticker's last bar with an adjusted close.
-- opening: bars, indicators
SELECT ticker, date, adj_close, volume, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk FROM bars WHERE adj_close IS NOT NULL) b
WHERE rk = 1
