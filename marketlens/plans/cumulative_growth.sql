-- Compounded growth per fund over dates on which all four have a return.
-- opening: bars, indicators
, r AS (SELECT ticker, date, ret_1d FROM p2 WHERE ticker IN ('NQX', 'UQX', 'BLX', 'LTB') AND ret_1d IS NOT NULL)
, common AS (SELECT date FROM r GROUP BY date HAVING count(*) = 4)
SELECT ticker, date, product(1 + ret_1d) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth
FROM r WHERE date IN (SELECT date FROM common)
