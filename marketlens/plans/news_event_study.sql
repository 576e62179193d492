-- Mean return beyond the market's at each bar around good and bad news.
-- opening: bars, indicators, articles
, market AS (SELECT date, avg(ret_1d) AS m FROM feat GROUP BY date),
numbered AS (
  SELECT ticker, f.date, ret_1d - m AS abnormal, row_number() OVER (PARTITION BY ticker ORDER BY f.date) AS n FROM feat f JOIN market USING (date)
),
placed AS (
  SELECT d.ticker, d.finbert_label_sum AS label, (SELECT min(b.date) FROM feat b WHERE b.ticker = d.ticker AND b.date BETWEEN d.date AND d.date + 5) AS date FROM daily d
),
nets AS (SELECT ticker, date, sum(label) AS net FROM placed WHERE date IS NOT NULL GROUP BY ticker, date HAVING sum(label) <> 0),
events AS (SELECT CASE WHEN net > 0 THEN 'positive' ELSE 'negative' END AS direction, ticker, n FROM nets JOIN numbered USING (ticker, date)),
every AS (SELECT direction, k AS "offset" FROM (VALUES ('positive'), ('negative')) d(direction), range(-5, 6) r(k)),
found AS (
  SELECT e.direction, e."offset", b.abnormal FROM every e LEFT JOIN events v ON v.direction = e.direction
  LEFT JOIN numbered b ON b.ticker = v.ticker AND b.n = v.n + e."offset"
),
stats AS (SELECT direction, "offset", count(abnormal) AS n_events, avg(abnormal) AS mean_abnormal, stddev_samp(abnormal) AS sd FROM found GROUP BY direction, "offset")
SELECT direction, CAST("offset" AS INTEGER) AS "offset", n_events, mean_abnormal,
  CASE WHEN n_events >= 2 AND sd > 0 THEN mean_abnormal / (sd / sqrt(n_events)) END AS t_stat,
  sum(coalesce(mean_abnormal, 0)) OVER (PARTITION BY direction ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS cum_abnormal
FROM stats
