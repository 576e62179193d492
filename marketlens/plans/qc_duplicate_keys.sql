-- Keys of the bar feed delivered more than once.
SELECT ticker, date, count(*) AS n_rows, count(*) - 1 AS n_extra, count(DISTINCT ingested_at) AS n_versions
FROM daily_bars GROUP BY ticker, date HAVING count(*) > 1
