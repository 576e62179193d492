-- Return over the last 5, 20 and 60 rows.
-- opening: bars, indicators
SELECT ticker, date, mom_5, mom_20, mom_60 FROM feat
