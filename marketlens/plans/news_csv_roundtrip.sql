-- The article table (as saved to CSV and read back).
-- opening: articles
SELECT title, media, date, "desc", link, ticker, query, query_type, relevant_keywords FROM universe
