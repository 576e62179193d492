-- Correlation of daily net sentiment and next-day return per ticker.
-- opening: bars, indicators, articles
, panel AS (
  SELECT p3.ticker, p3.date, p3.adj_close, p3.ret_1d, p3.ret_fwd_1d,
    d.finbert_label_sum, d.n_articles, d.finbert_pos_sum, d.finbert_neg_sum
  FROM p3 LEFT JOIN daily d ON p3.ticker = d.ticker AND p3.date = d.date
)
SELECT ticker, count(*) AS n_days,
  CASE WHEN count(*) >= 3 AND var_samp(CAST(finbert_label_sum AS DOUBLE)) > 0 AND var_samp(ret_fwd_1d) > 0
       THEN corr(CAST(finbert_label_sum AS DOUBLE), ret_fwd_1d) END AS corr
FROM panel WHERE finbert_label_sum IS NOT NULL AND ret_fwd_1d IS NOT NULL GROUP BY ticker
