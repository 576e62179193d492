-- Landed bars of the ETFs from 2020-01-01, as delivered.
SELECT ticker, date, open, high, low, close, adj_close, volume, ingested_at FROM daily_bars
WHERE ticker IN (SELECT ticker FROM instruments WHERE asset_class = 'etf') AND date >= DATE '2020-01-01'
