-- Indicators over every trading day from each ticker's first to its last bar.
WITH latest AS (
  SELECT f.*, row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) AS rn FROM daily_bars f
),
days AS (
  SELECT DISTINCT i.ticker, c.date FROM instruments i JOIN exchange_calendar c ON i.exchange = c.exchange
),
on_days AS (SELECT l.* FROM latest l JOIN days d ON l.ticker = d.ticker AND l.date = d.date WHERE rn = 1),
span AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM on_days GROUP BY ticker),
bars AS (
  SELECT d.ticker, d.date, o.ticker IS NOT NULL AS has_bar,
    CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
    CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close,
    CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close, CASE WHEN NOT isnan(volume) THEN volume END AS volume
  FROM days d JOIN span s ON d.ticker = s.ticker AND d.date BETWEEN s.first_day AND s.last_day
  LEFT JOIN on_days o ON d.ticker = o.ticker AND d.date = o.date
)
-- opening: indicators
SELECT date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d, sma_10, sma_20, sma_50, sma_200, trend_20_50_up, trend_50_200_up, mom_5, mom_20, mom_60, vol_10d, vol_60d, dd_60d, vol_ma_20, vol_ma_60, vol_z_20, vol_z_60, dollar_vol, dist_to_20d_high, dist_to_20d_low, breakout_20d_high, breakdown_20d_low, has_bar FROM feat
