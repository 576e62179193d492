-- Tickers whose largest gap between consecutive distinct dates exceeds 5 days.
WITH d AS (SELECT DISTINCT ticker, date FROM daily_bars),
g AS (SELECT ticker, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM d)
SELECT ticker, CAST(max(gap) AS INTEGER) AS max_gap_days FROM g GROUP BY ticker HAVING max(gap) > 5
