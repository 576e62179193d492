-- Articles scored with the weights of the landed model in their readable form.
-- opening: articles
, model AS (SELECT decode(content)::JSON AS w FROM sentiment_model_files WHERE file = 'weights.json'),
config AS (SELECT decode(content)::JSON AS c FROM sentiment_model_files WHERE file = 'config.json'),
outputs AS (
  SELECT k AS output, json_extract_string(c, '$.id2label."' || k || '"') AS name, CAST(json_extract(w, '$.bias[' || k || ']') AS DOUBLE) AS bias
  FROM config, model, range(3) r(k)
),
weights AS (
  SELECT json_extract_string(t, '$.token') AS token, k AS output, CAST(json_extract(t, '$.weights[' || k || ']') AS DOUBLE) AS weight
  FROM (SELECT unnest(CAST(json_extract(w, '$.tokens') AS JSON[])) AS t FROM model) x, range(3) r(k)
),
texts AS (
  SELECT DISTINCT title, "desc", regexp_replace(coalesce(title, '') || ' ' || coalesce("desc", ''), '^\s+|\s+$', '', 'g') AS text FROM universe
),
numbered AS (SELECT row_number() OVER () AS n, *, regexp_extract_all(lower(text), '[a-z]+')[1:128] AS tokens FROM texts),
sums AS (
  SELECT n, output, sum(weight) AS total FROM (SELECT n, unnest(tokens) AS token FROM numbered) t JOIN weights USING (token) GROUP BY n, output
),
logits AS (
  SELECT t.n, o.name, exp(o.bias + coalesce(s.total / len(t.tokens), 0)) AS e
  FROM numbered t CROSS JOIN outputs o LEFT JOIN sums s ON s.n = t.n AND s.output = o.output
),
probabilities AS (
  SELECT n, sum(e) FILTER (WHERE name = 'positive') / sum(e) AS p, sum(e) FILTER (WHERE name = 'negative') / sum(e) AS m,
    sum(e) FILTER (WHERE name = 'neutral') / sum(e) AS z
  FROM logits GROUP BY n
),
model_scores AS (
  SELECT title, "desc", CASE WHEN text = '' THEN 0 ELSE p END AS p, CASE WHEN text = '' THEN 0 ELSE m END AS m, CASE WHEN text = '' THEN 1 ELSE z END AS z
  FROM numbered JOIN probabilities USING (n)
)
SELECT u.title, u.media, u.date, u."desc", u.link, u.ticker, u.query, u.query_type, u.relevant_keywords,
  CAST(p AS DOUBLE) AS finbert_positive, CAST(m AS DOUBLE) AS finbert_negative, CAST(z AS DOUBLE) AS finbert_neutral,
  CASE WHEN p > m THEN 1 WHEN m > p THEN -1 ELSE 0 END AS finbert_label
FROM universe u JOIN model_scores s ON u.title IS NOT DISTINCT FROM s.title AND u."desc" IS NOT DISTINCT FROM s."desc"
