-- Bars delivered in more than one version, and whether close or volume changed.
WITH v AS (SELECT DISTINCT ticker, date, ingested_at, close, volume FROM daily_bars),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS a,
             row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC) AS z,
             count(*) OVER (PARTITION BY ticker, date) AS n FROM v),
f AS (SELECT * FROM r WHERE a = 1 AND n > 1),
l AS (SELECT * FROM r WHERE z = 1 AND n > 1)
SELECT f.ticker, f.date, f.n AS n_versions, f.ingested_at AS first_ingested_at, l.ingested_at AS last_ingested_at,
  f.close IS DISTINCT FROM l.close AS close_changed,
  f.volume IS DISTINCT FROM l.volume AS volume_changed
FROM f JOIN l ON f.ticker = l.ticker AND f.date = l.date
