-- Daily sentiment totals per ticker from the saved scores.
-- opening: articles
SELECT * FROM daily
