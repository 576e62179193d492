-- All indicators over the rows of bars.
p1 AS (
  SELECT *,
    last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pf,
    CASE WHEN adj_close > 0 THEN ln(adj_close) END AS lp
  FROM bars
),
p2 AS (
  SELECT *,
    pf / NULLIF(lag(pf) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret_1d,
    lp - lag(lp) OVER (PARTITION BY ticker ORDER BY date) AS log_ret_1d
  FROM p1
),
p3 AS (
  SELECT *,
    lead(ret_1d) OVER (PARTITION BY ticker ORDER BY date) AS ret_fwd_1d,
    lead(pf, 5) OVER (PARTITION BY ticker ORDER BY date) / NULLIF(pf, 0) - 1 AS ret_fwd_5d,
    CASE WHEN count(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 10 THEN stddev_samp(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END * sqrt(252) AS vol_10d,
    CASE WHEN count(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20 THEN stddev_samp(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END * sqrt(252) AS vol_20d,
    CASE WHEN count(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 60 THEN stddev_samp(log_ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END * sqrt(252) AS vol_60d,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) >= 10 THEN avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS sma_10,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20 THEN avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 50 THEN avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) >= 200 THEN avg(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200,
    pf / NULLIF(lag(pf, 5) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS mom_5,
    pf / NULLIF(lag(pf, 20) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS mom_20,
    pf / NULLIF(lag(pf, 60) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS mom_60,
    adj_close / NULLIF(CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 20 THEN max(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END, 0) - 1 AS dd_60d,
    CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 5 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol_ma_20,
    CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 10 THEN avg(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS vol_ma_60,
    CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 5 THEN stddev_samp(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol_sd_20,
    CASE WHEN count(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) >= 10 THEN stddev_samp(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS vol_sd_60,
    adj_close * volume AS dollar_vol,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20 THEN max(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS hi_20,
    CASE WHEN count(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) >= 20 THEN min(adj_close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS lo_20
  FROM p2
),
feat AS (
  SELECT *,
    CASE WHEN sma_20 > sma_50 THEN 1 ELSE 0 END AS trend_20_50_up,
    CASE WHEN sma_50 > sma_200 THEN 1 ELSE 0 END AS trend_50_200_up,
    (volume - vol_ma_20) / NULLIF(vol_sd_20, 0) AS vol_z_20,
    (volume - vol_ma_60) / NULLIF(vol_sd_60, 0) AS vol_z_60,
    adj_close / NULLIF(hi_20, 0) - 1 AS dist_to_20d_high,
    adj_close / NULLIF(lo_20, 0) - 1 AS dist_to_20d_low,
    CASE WHEN adj_close >= hi_20 THEN 1 ELSE 0 END AS breakout_20d_high,
    CASE WHEN adj_close <= lo_20 THEN 1 ELSE 0 END AS breakdown_20d_low
  FROM p3
)
