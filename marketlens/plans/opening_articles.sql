-- Articles, their dedup, tags and scores, and daily totals, for statements that begin with them.
ok AS (
  SELECT request_id, query, requested_at, from_date,
         CAST(json_extract(body, '$.articles') AS JSON[]) AS arr
  FROM (SELECT request_id, query, requested_at, from_date,
               CASE WHEN json_valid(body) THEN body END AS body FROM news_responses s0) s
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
plan AS (
  SELECT i.ticker, CAST(coalesce(p.phrase_pos, 1) AS INTEGER) AS query_pos,
         coalesce(p.phrase, i.ticker || ' ETF') AS query, coalesce(p.query_type, 'etf') AS query_type
  FROM (SELECT DISTINCT ticker FROM instruments WHERE ticker IS NOT NULL) i
  LEFT JOIN (SELECT DISTINCT ticker, phrase_pos, phrase, query_type FROM search_phrases) p ON i.ticker = p.ticker
),
terms AS (SELECT DISTINCT lower(term) AS t FROM vocabulary WHERE term IS NOT NULL),
ranked AS (
  SELECT f.*, p.ticker, p.query_pos, p.query_type,
         row_number() OVER (PARTITION BY p.ticker, f.link ORDER BY p.query_pos, f.requested_at, f.request_id, f.article_pos) AS rk
  FROM flat f JOIN plan p ON f.query = p.query
),
survivors AS (SELECT * FROM ranked WHERE rk = 1),
universe AS (
  SELECT title, media, date, "desc", link, ticker, query, query_type,
    coalesce((SELECT list_sort(list(t)) FROM terms
              WHERE contains(lower(coalesce(title, '') || ' ' || coalesce("desc", '')), t)), []) AS relevant_keywords
  FROM survivors
),
pos AS (SELECT DISTINCT lower(term) AS t FROM vocabulary WHERE polarity = 1),
neg AS (SELECT DISTINCT lower(term) AS t FROM vocabulary WHERE polarity = -1),
counted AS (
  SELECT u.*,
    (SELECT count(*) FROM pos WHERE contains(lower(coalesce(u.title, '') || ' ' || coalesce(u."desc", '')), pos.t)) AS np,
    (SELECT count(*) FROM neg WHERE contains(lower(coalesce(u.title, '') || ' ' || coalesce(u."desc", '')), neg.t)) AS nn
  FROM universe u
),
scored AS (
  SELECT title, media, date, "desc", link, ticker, query, query_type, relevant_keywords,
    np / (np + nn + 1.0) AS finbert_positive, nn / (np + nn + 1.0) AS finbert_negative,
    1.0 / (np + nn + 1.0) AS finbert_neutral,
    CASE WHEN np > nn THEN 1 WHEN nn > np THEN -1 ELSE 0 END AS finbert_label
  FROM counted
),
daily AS (
  SELECT ticker, CAST(timezone('UTC', date) AS DATE) AS date,
    sum(finbert_positive) AS finbert_pos_sum, sum(finbert_negative) AS finbert_neg_sum,
    sum(finbert_neutral) AS finbert_neu_sum, CAST(sum(finbert_label) AS BIGINT) AS finbert_label_sum,
    count(title) AS n_articles
  FROM scored WHERE ticker IS NOT NULL AND date IS NOT NULL
  GROUP BY ticker, CAST(timezone('UTC', date) AS DATE)
)
