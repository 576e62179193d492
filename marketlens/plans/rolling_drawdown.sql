-- Fall from the 60-row peak given 20 prices.
-- opening: bars, indicators
SELECT ticker, date, dd_60d FROM feat
