-- Final state of the streamed daily sentiment totals.
-- opening: articles
SELECT * FROM daily
