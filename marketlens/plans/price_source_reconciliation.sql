-- Bars on which the feed and the download files disagree about adjusted close or volume.
-- opening: bars, files
, shared AS (SELECT ticker FROM bars INTERSECT SELECT ticker FROM files)
SELECT coalesce(b.ticker, f.ticker) AS ticker, coalesce(b.date, f.date) AS date,
  b.ticker IS NOT NULL AS in_feed, f.ticker IS NOT NULL AS in_file,
  b.adj_close AS feed_adj_close, f.adj_close AS file_adj_close, b.volume AS feed_volume, f.volume AS file_volume
FROM bars b FULL JOIN files f ON b.ticker = f.ticker AND b.date = f.date
WHERE coalesce(b.ticker, f.ticker) IN (SELECT ticker FROM shared)
  AND (b.adj_close IS DISTINCT FROM f.adj_close OR b.volume IS DISTINCT FROM f.volume)
