-- Requests that produced no articles, with the reason.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS dup FROM news_responses) x WHERE dup = 1),
c AS (
  SELECT request_id, query, requested_at, CASE WHEN json_valid(body) THEN body END AS body,
    CASE WHEN body IS NULL THEN 'no_response'
         WHEN NOT json_valid(body) THEN 'unparseable'
         WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' THEN 'unparseable'
         WHEN coalesce(json_extract_string(body, '$.status'), '') <> 'ok' THEN 'error'
         WHEN coalesce(json_array_length(CASE WHEN json_type(body, '$.articles') = 'ARRAY' THEN json_extract(body, '$.articles') END), 0) = 0 THEN 'empty'
         ELSE 'ok' END AS reason
  FROM r)
SELECT request_id, query, requested_at, reason,
  CASE WHEN reason IN ('error', 'empty') THEN json_extract_string(body, '$.code') END AS code,
  CASE WHEN reason IN ('error', 'empty') THEN json_extract_string(body, '$.message') END AS message
FROM c WHERE reason <> 'ok'
