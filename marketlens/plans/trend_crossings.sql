-- Dates on which a trend flag changes state.
-- opening: bars, indicators
SELECT ticker, date, flag, new_value FROM (
  SELECT ticker, date, 'trend_20_50_up' AS flag, trend_20_50_up AS new_value, lag(trend_20_50_up) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM feat
  UNION ALL
  SELECT ticker, date, 'trend_50_200_up', trend_50_200_up, lag(trend_50_200_up) OVER (PARTITION BY ticker ORDER BY date) FROM feat) c
WHERE prev IS NOT NULL AND new_value <> prev
