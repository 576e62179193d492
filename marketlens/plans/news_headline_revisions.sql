-- Links served with more than one distinct headline.
WITH ok AS (
  SELECT request_id, query, requested_at, from_date,
         CAST(json_extract(body, '$.articles') AS JSON[]) AS arr
  FROM (SELECT request_id, query, requested_at, from_date,
               CASE WHEN json_valid(body) THEN body END AS body FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS dup FROM news_responses) r WHERE dup = 1) s0) s
  WHERE json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.status') = 'ok' AND json_type(body, '$.articles') = 'ARRAY'
),
arts AS (
  SELECT request_id, query, requested_at, from_date, unnest(arr) AS a, unnest(range(0, len(arr))) AS article_pos FROM ok
),
flat AS (
  SELECT request_id, CAST(article_pos AS INTEGER) AS article_pos, query, requested_at, from_date,
    json_extract_string(a, '$.title') AS title,
    CASE json_type(a, '$.source') WHEN 'OBJECT' THEN json_extract_string(a, '$.source.name')
         WHEN 'VARCHAR' THEN json_extract_string(a, '$.source') END AS media,
    CASE WHEN regexp_matches(trim(json_extract_string(a, '$.publishedAt')), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$') THEN TRY_CAST(regexp_extract(trim(json_extract_string(a, '$.publishedAt')), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$', 1) || 'T' || regexp_extract(trim(json_extract_string(a, '$.publishedAt')), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$', 2) || coalesce(nullif(regexp_extract(trim(json_extract_string(a, '$.publishedAt')), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$', 3), ''), ':00') || coalesce(nullif(regexp_extract(trim(json_extract_string(a, '$.publishedAt')), '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$', 5), ''), 'Z') AS TIMESTAMPTZ) END AS date,
    json_extract_string(a, '$.description') AS "desc",
    json_extract_string(a, '$.url') AS link
  FROM arts WHERE article_pos < 50
),
o AS (SELECT *, row_number() OVER (PARTITION BY link ORDER BY requested_at, request_id, article_pos) AS a,
              row_number() OVER (PARTITION BY link ORDER BY requested_at DESC, request_id DESC, article_pos DESC) AS z
       FROM flat WHERE link IS NOT NULL),
g AS (SELECT link, count(DISTINCT coalesce(title, chr(0) || 'null')) AS n_titles, count(*) AS n_rows,
             max(title) FILTER (WHERE a = 1) AS first_title, max(title) FILTER (WHERE z = 1) AS last_title
      FROM o GROUP BY link)
SELECT link, n_titles, n_rows, first_title, last_title FROM g WHERE n_titles > 1
