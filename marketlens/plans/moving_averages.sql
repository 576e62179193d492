-- Moving averages of the adjusted close over full windows.
-- opening: bars, indicators
SELECT ticker, date, sma_10, sma_20, sma_50, sma_200 FROM feat
