-- Fifty equal-width bins of each ticker's daily returns.
-- opening: bars, indicators
, r AS (SELECT ticker, ret_1d AS x FROM p2 WHERE ret_1d IS NOT NULL)
, b AS (SELECT ticker, min(x) AS mn, max(x) AS mx FROM r GROUP BY ticker)
, bw AS (SELECT ticker,
         CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM b)
, bw2 AS (SELECT ticker, lo, (hi - lo) / 50 AS w FROM bw)
, binned AS (SELECT r.ticker, CAST(least(50, 1 + floor((x - lo) / w)) AS INTEGER) AS bin, lo, w FROM r JOIN bw2 USING (ticker))
SELECT ticker, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, count(*) AS n
FROM binned GROUP BY ticker, bin, lo, w
