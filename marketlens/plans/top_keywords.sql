-- The five most mentioned terms per ticker.
-- opening: articles
, kc AS (SELECT ticker, t AS term, count(*) AS n_articles FROM (SELECT ticker, unnest(relevant_keywords) AS t FROM universe) k GROUP BY ticker, t)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY n_articles DESC, term ASC) AS INTEGER) AS rank FROM kc)
SELECT ticker, rank, term, n_articles FROM r WHERE rank <= 5
