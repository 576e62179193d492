-- Simple (forward-filled) and log one-row returns per ticker.
-- opening: bars, indicators
SELECT ticker, date, ret_1d, log_ret_1d FROM feat
