-- Final state of the streamed article table.
-- opening: articles
SELECT title, media, date, "desc", link, ticker, query, query_type, relevant_keywords FROM universe
