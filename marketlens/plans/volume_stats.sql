-- Rolling mean and z-score of volume.
-- opening: bars, indicators
SELECT ticker, date, vol_ma_20, vol_ma_60, vol_z_20, vol_z_60 FROM feat
