-- Runs of days that no complete answer covers, found day by day.
-- opening: articles
, asked AS (SELECT DISTINCT query FROM plan),
bodies AS (SELECT query, from_date, to_date, CASE WHEN json_valid(body) THEN body END AS body FROM news_responses),
answers AS (
  SELECT DISTINCT query, from_date, to_date,
    coalesce(json_type(body, '$.totalResults') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND TRY_CAST(json_extract_string(body, '$.totalResults') AS DOUBLE)
        > CASE WHEN json_type(body, '$.articles') = 'ARRAY' THEN json_array_length(body, '$.articles') ELSE 0 END, false) AS cut
  FROM bodies WHERE json_type(body) = 'OBJECT' AND json_extract_string(body, '$.status') = 'ok'),
days AS (
  SELECT query, CAST(d AS DATE) AS day
  FROM asked, (SELECT unnest(generate_series(DATE '2010-01-01', (SELECT max(to_date) FROM news_responses), INTERVAL 1 DAY)) AS d) s),
held AS (
  SELECT d.query, d.day, CASE WHEN bool_or(NOT a.cut) THEN 'done' WHEN bool_or(a.cut) THEN 'cut' ELSE 'missing' END AS reason
  FROM days d LEFT JOIN answers a ON a.query = d.query AND d.day BETWEEN a.from_date AND a.to_date GROUP BY d.query, d.day),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY query, reason ORDER BY day) AS INTEGER) AS run FROM held)
SELECT query, min(day) AS from_date, max(day) AS to_date, reason FROM numbered WHERE reason <> 'done' GROUP BY query, reason, run
