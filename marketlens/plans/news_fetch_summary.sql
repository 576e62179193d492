-- Request outcomes, article entries and distinct links per query.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS dup FROM news_responses) x WHERE dup = 1),
v AS (SELECT query, CASE WHEN json_valid(body) THEN body END AS body FROM r),
c AS (
  SELECT query, body,
    coalesce(json_type(body) = 'OBJECT' AND json_extract_string(body, '$.status') = 'ok', false) AS is_ok
  FROM v),
q AS (
  SELECT query, count(*) AS n_requests, count(*) FILTER (WHERE is_ok) AS n_ok, count(*) FILTER (WHERE NOT is_ok) AS n_failed,
    CAST(coalesce(sum(CASE WHEN is_ok AND json_type(body, '$.articles') = 'ARRAY' THEN json_array_length(json_extract(body, '$.articles')) ELSE 0 END), 0) AS BIGINT) AS n_articles
  FROM c GROUP BY query),
l AS (
  SELECT query, count(DISTINCT link) AS n_links FROM (
    SELECT query, json_extract_string(unnest(CAST(json_extract(body, '$.articles') AS JSON[])), '$.url') AS link
    FROM c WHERE is_ok AND json_type(body, '$.articles') = 'ARRAY') u
  WHERE link IS NOT NULL GROUP BY query)
SELECT q.query, n_requests, n_ok, n_failed, n_articles, CAST(coalesce(n_links, 0) AS BIGINT) AS n_links
FROM q LEFT JOIN l ON q.query = l.query
