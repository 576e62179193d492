-- Indicators per bar with the day's and trailing 5/20-day net sentiment.
-- opening: bars, indicators, articles
SELECT f.ticker, f.date, f.adj_close, f.ret_1d, f.ret_fwd_1d, f.ret_fwd_5d, f.vol_20d, f.sma_50, f.sma_200,
  f.trend_50_200_up, f.mom_20, f.dd_60d, f.vol_z_20,
  d.finbert_label_sum, d.n_articles,
  CAST(coalesce((SELECT sum(x.finbert_label_sum) FROM daily x WHERE x.ticker = f.ticker AND x.date BETWEEN f.date - 4 AND f.date), 0) AS BIGINT) AS net_5d,
  CAST(coalesce((SELECT sum(x.n_articles) FROM daily x WHERE x.ticker = f.ticker AND x.date BETWEEN f.date - 4 AND f.date), 0) AS BIGINT) AS n_articles_5d,
  CAST(coalesce((SELECT sum(x.finbert_label_sum) FROM daily x WHERE x.ticker = f.ticker AND x.date BETWEEN f.date - 19 AND f.date), 0) AS BIGINT) AS net_20d,
  CAST(coalesce((SELECT sum(x.n_articles) FROM daily x WHERE x.ticker = f.ticker AND x.date BETWEEN f.date - 19 AND f.date), 0) AS BIGINT) AS n_articles_20d
FROM feat f LEFT JOIN daily d ON f.ticker = d.ticker AND f.date = d.date
