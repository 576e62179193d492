-- All feature columns per resolved bar (latest version per ticker and date).
-- opening: bars, indicators
SELECT date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d, sma_10, sma_20, sma_50, sma_200, trend_20_50_up, trend_50_200_up, mom_5, mom_20, mom_60, vol_10d, vol_60d, dd_60d, vol_ma_20, vol_ma_60, vol_z_20, vol_z_60, dollar_vol, dist_to_20d_high, dist_to_20d_low, breakout_20d_high, breakdown_20d_low FROM feat
