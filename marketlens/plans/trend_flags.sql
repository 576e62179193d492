-- Faster average strictly above the slower one.
-- opening: bars, indicators
SELECT ticker, date, trend_20_50_up, trend_50_200_up FROM feat
