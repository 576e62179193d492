-- NQX's price, return, volatility and averages in date order.
-- opening: bars, indicators
SELECT date, adj_close, ret_1d, vol_20d, sma_20, sma_50 FROM feat WHERE ticker = 'NQX' ORDER BY date
