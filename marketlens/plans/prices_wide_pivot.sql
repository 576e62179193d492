-- Adjusted closes of four funds on the dates all four have one.
-- opening: bars, indicators
SELECT date, NQX, UQX, BLX, LTB FROM (
  SELECT date,
    max(adj_close) FILTER (WHERE ticker = 'NQX') AS NQX,
    max(adj_close) FILTER (WHERE ticker = 'UQX') AS UQX,
    max(adj_close) FILTER (WHERE ticker = 'BLX') AS BLX,
    max(adj_close) FILTER (WHERE ticker = 'LTB') AS LTB
  FROM bars WHERE ticker IN ('NQX', 'UQX', 'BLX', 'LTB') GROUP BY date) w
WHERE NQX IS NOT NULL AND UQX IS NOT NULL AND BLX IS NOT NULL AND LTB IS NOT NULL
