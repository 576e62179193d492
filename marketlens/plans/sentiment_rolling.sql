-- Trailing 5- and 20-day net sentiment and article counts.
-- opening: articles
SELECT ticker, date,
  CAST(sum(finbert_label_sum) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS net_5d,
  CAST(sum(n_articles) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_articles_5d,
  CAST(sum(finbert_label_sum) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 19 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS net_20d,
  CAST(sum(n_articles) OVER (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 19 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS n_articles_20d
FROM daily
