-- Features of the ETFs in 2024, computed over full history.
-- opening: bars, indicators
SELECT ticker, date, adj_close, ret_1d, ret_fwd_5d, vol_20d, sma_200, mom_60, dd_60d, vol_z_60, breakout_20d_high
FROM feat WHERE ticker IN (SELECT ticker FROM instruments WHERE asset_class = 'etf')
  AND date >= DATE '2024-01-01' AND date < DATE '2025-01-01'
