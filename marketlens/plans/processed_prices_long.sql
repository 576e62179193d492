-- The processed price table built from the long bar feed.
-- opening: bars, indicators
SELECT date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d FROM feat
