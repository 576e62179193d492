-- Per ticker: span, bars, delivered rows, empty bars and restated dates.
WITH k AS (
  SELECT ticker, date, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
    arg_max(CASE WHEN (open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low))
                  AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close))
                  AND (volume IS NULL OR isnan(volume)) THEN 1 ELSE 0 END, ingested_at) AS is_empty
  FROM daily_bars GROUP BY ticker, date)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
  CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(is_empty) AS BIGINT) AS n_empty,
  count(*) FILTER (WHERE n_versions > 1) AS n_restated
FROM k GROUP BY ticker
