-- The processed price table built from the wide download files.
-- opening: files
, bars AS (SELECT * FROM files)
-- opening: indicators
SELECT date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d FROM feat
