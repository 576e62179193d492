-- Articles per outlet and ticker with first and last publication time.
-- opening: articles
SELECT ticker, media, count(*) AS n_articles, min(date) AS first_date, max(date) AS last_date FROM universe GROUP BY ticker, media
