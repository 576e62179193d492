-- Adjusted close times volume per bar.
-- opening: bars, indicators
SELECT ticker, date, dollar_vol FROM feat
