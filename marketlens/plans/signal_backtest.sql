-- Daily return, growth and drawdown of holding uptrends without bad news, beside the whole market.
-- opening: bars, indicators, articles
, held AS (
  SELECT f.date, f.ret_fwd_1d AS r, trend_20_50_up = 1 AND coalesce(d.finbert_label_sum, 0) >= 0 AS h
  FROM feat f LEFT JOIN daily d ON f.ticker = d.ticker AND f.date = d.date WHERE f.ret_fwd_1d IS NOT NULL
),
by_day AS (SELECT date, count_if(h) AS n_held, coalesce(avg(r) FILTER (WHERE h), 0) AS ret, avg(r) AS market_ret FROM held GROUP BY date),
grown AS (
  SELECT *, product(1 + ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS growth,
    product(1 + market_ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS market_growth FROM by_day
)
SELECT date, CAST(n_held AS BIGINT) AS n_held, ret, growth,
  growth / greatest(1, max(growth) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING)) - 1 AS drawdown, market_ret, market_growth FROM grown
