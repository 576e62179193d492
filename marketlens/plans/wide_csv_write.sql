-- The curated funds' resolved bars as lines of a two-header wide CSV file.
-- opening: bars, indicators
, w AS (
  SELECT date,
    max(adj_close) FILTER (WHERE ticker = 'NQX') AS adj_close_nqx,
    max(adj_close) FILTER (WHERE ticker = 'UQX') AS adj_close_uqx,
    max(adj_close) FILTER (WHERE ticker = 'BLX') AS adj_close_blx,
    max(adj_close) FILTER (WHERE ticker = 'LTB') AS adj_close_ltb,
    max(close) FILTER (WHERE ticker = 'NQX') AS close_nqx,
    max(close) FILTER (WHERE ticker = 'UQX') AS close_uqx,
    max(close) FILTER (WHERE ticker = 'BLX') AS close_blx,
    max(close) FILTER (WHERE ticker = 'LTB') AS close_ltb,
    max(high) FILTER (WHERE ticker = 'NQX') AS high_nqx,
    max(high) FILTER (WHERE ticker = 'UQX') AS high_uqx,
    max(high) FILTER (WHERE ticker = 'BLX') AS high_blx,
    max(high) FILTER (WHERE ticker = 'LTB') AS high_ltb,
    max(low) FILTER (WHERE ticker = 'NQX') AS low_nqx,
    max(low) FILTER (WHERE ticker = 'UQX') AS low_uqx,
    max(low) FILTER (WHERE ticker = 'BLX') AS low_blx,
    max(low) FILTER (WHERE ticker = 'LTB') AS low_ltb,
    max(open) FILTER (WHERE ticker = 'NQX') AS open_nqx,
    max(open) FILTER (WHERE ticker = 'UQX') AS open_uqx,
    max(open) FILTER (WHERE ticker = 'BLX') AS open_blx,
    max(open) FILTER (WHERE ticker = 'LTB') AS open_ltb,
    max(volume) FILTER (WHERE ticker = 'NQX') AS volume_nqx,
    max(volume) FILTER (WHERE ticker = 'UQX') AS volume_uqx,
    max(volume) FILTER (WHERE ticker = 'BLX') AS volume_blx,
    max(volume) FILTER (WHERE ticker = 'LTB') AS volume_ltb
  FROM bars WHERE ticker IN ('NQX', 'UQX', 'BLX', 'LTB') GROUP BY date
)
, body AS (
  SELECT date, strftime(date, '%Y-%m-%d') || ',' || concat_ws(',', coalesce(CAST(adj_close_nqx AS VARCHAR), ''), coalesce(CAST(adj_close_uqx AS VARCHAR), ''), coalesce(CAST(adj_close_blx AS VARCHAR), ''), coalesce(CAST(adj_close_ltb AS VARCHAR), ''), coalesce(CAST(close_nqx AS VARCHAR), ''), coalesce(CAST(close_uqx AS VARCHAR), ''), coalesce(CAST(close_blx AS VARCHAR), ''), coalesce(CAST(close_ltb AS VARCHAR), ''), coalesce(CAST(high_nqx AS VARCHAR), ''), coalesce(CAST(high_uqx AS VARCHAR), ''), coalesce(CAST(high_blx AS VARCHAR), ''), coalesce(CAST(high_ltb AS VARCHAR), ''), coalesce(CAST(low_nqx AS VARCHAR), ''), coalesce(CAST(low_uqx AS VARCHAR), ''), coalesce(CAST(low_blx AS VARCHAR), ''), coalesce(CAST(low_ltb AS VARCHAR), ''), coalesce(CAST(open_nqx AS VARCHAR), ''), coalesce(CAST(open_uqx AS VARCHAR), ''), coalesce(CAST(open_blx AS VARCHAR), ''), coalesce(CAST(open_ltb AS VARCHAR), ''), coalesce(CAST(volume_nqx AS VARCHAR), ''), coalesce(CAST(volume_uqx AS VARCHAR), ''), coalesce(CAST(volume_blx AS VARCHAR), ''), coalesce(CAST(volume_ltb AS VARCHAR), '')) AS line
  FROM w WHERE adj_close_nqx IS NOT NULL OR adj_close_uqx IS NOT NULL OR adj_close_blx IS NOT NULL OR adj_close_ltb IS NOT NULL OR close_nqx IS NOT NULL OR close_uqx IS NOT NULL OR close_blx IS NOT NULL OR close_ltb IS NOT NULL OR high_nqx IS NOT NULL OR high_uqx IS NOT NULL OR high_blx IS NOT NULL OR high_ltb IS NOT NULL OR low_nqx IS NOT NULL OR low_uqx IS NOT NULL OR low_blx IS NOT NULL OR low_ltb IS NOT NULL OR open_nqx IS NOT NULL OR open_uqx IS NOT NULL OR open_blx IS NOT NULL OR open_ltb IS NOT NULL OR volume_nqx IS NOT NULL OR volume_uqx IS NOT NULL OR volume_blx IS NOT NULL OR volume_ltb IS NOT NULL
)
SELECT 1 AS line_no, 'Price,Adj Close,Adj Close,Adj Close,Adj Close,Close,Close,Close,Close,High,High,High,High,Low,Low,Low,Low,Open,Open,Open,Open,Volume,Volume,Volume,Volume' AS line
UNION ALL SELECT 2, 'Ticker,NQX,UQX,BLX,LTB,NQX,UQX,BLX,LTB,NQX,UQX,BLX,LTB,NQX,UQX,BLX,LTB,NQX,UQX,BLX,LTB,NQX,UQX,BLX,LTB'
UNION ALL SELECT 3, 'Date,,,,,,,,,,,,,,,,,,,,,,,,'
UNION ALL SELECT CAST(3 + row_number() OVER (ORDER BY date) AS INTEGER), line FROM body
