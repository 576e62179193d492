-- Search phrases per ticker, defaulting to '<ticker> ETF'.
-- opening: articles
SELECT ticker, query_pos, query, query_type FROM plan
