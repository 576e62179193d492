-- Daily sentiment totals per ticker.
-- opening: articles
SELECT * FROM daily
