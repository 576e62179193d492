-- Final state of the streamed returns: returns over the resolved bars.
-- opening: bars, indicators
SELECT ticker, date, adj_close, ret_1d, log_ret_1d FROM feat
