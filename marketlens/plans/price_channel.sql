-- Distance to the 20-row high and low and touch flags.
-- opening: bars, indicators
SELECT ticker, date, dist_to_20d_high, dist_to_20d_low, breakout_20d_high, breakdown_20d_low FROM feat
