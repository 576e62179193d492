-- Each ticker's feature row at its last bar.
-- opening: bars, indicators
SELECT ticker, date, adj_close, ret_1d, vol_20d, sma_50, sma_200, trend_50_200_up, mom_20, dd_60d, vol_z_20
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk FROM feat) f WHERE rk = 1
