-- Monthly target weights by inverse volatility, and those of the month before moved by prices.
-- opening: bars, indicators
, ends AS (SELECT DISTINCT last_day(date) AS month_end FROM feat),
chosen AS (
  SELECT ticker, last_day(date) AS month_end, adj_close, 1 / vol_20d AS share
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, last_day(date) ORDER BY date DESC) AS back FROM feat) f
  WHERE back = 1 AND last_day(date) - date < 5 AND adj_close > 0 AND trend_20_50_up = 1 AND vol_20d >= 0.001),
target AS (SELECT *, share / sum(share) OVER (PARTITION BY month_end) AS w FROM chosen),
moved AS (
  SELECT t.ticker, last_day(t.month_end + 1) AS month_end,
    w * (SELECT arg_max(f.adj_close, f.date) FROM feat f WHERE f.ticker = t.ticker AND f.adj_close IS NOT NULL AND f.date <= last_day(t.month_end + 1)) / t.adj_close AS v
  FROM target t),
drifted AS (SELECT *, coalesce(v / nullif(sum(v) OVER (PARTITION BY month_end), 0), 0) AS w FROM moved)
SELECT coalesce(t.month_end, d.month_end) AS month_end, coalesce(t.ticker, d.ticker) AS ticker,
  coalesce(t.w, 0) AS target_weight, coalesce(d.w, 0) AS drifted_weight
FROM target t FULL JOIN drifted d ON t.month_end = d.month_end AND t.ticker = d.ticker
WHERE coalesce(t.month_end, d.month_end) <= (SELECT max(month_end) FROM ends)
