-- Annualised rolling volatility of log returns over 10, 20 and 60 rows.
-- opening: bars, indicators
SELECT ticker, date, vol_10d, vol_20d, vol_60d FROM feat
