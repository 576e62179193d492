-- Next-row and five-row-ahead returns per ticker.
-- opening: bars, indicators
SELECT ticker, date, ret_fwd_1d, ret_fwd_5d FROM feat
