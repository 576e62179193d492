-- Deduplicated articles per ticker mentioning each term.
-- opening: articles
SELECT ticker, t AS term, count(*) AS n_articles FROM (SELECT ticker, unnest(relevant_keywords) AS t FROM universe) k GROUP BY ticker, t
