-- Daily prices and labels joined with daily sentiment.
-- opening: bars, indicators, articles
, panel AS (
  SELECT p3.ticker, p3.date, p3.adj_close, p3.ret_1d, p3.ret_fwd_1d,
    d.finbert_label_sum, d.n_articles, d.finbert_pos_sum, d.finbert_neg_sum
  FROM p3 LEFT JOIN daily d ON p3.ticker = d.ticker AND p3.date = d.date
)
SELECT * FROM panel
