-- Typed price rows of the wide download files.
lines AS (
  SELECT export_id, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS cells FROM bar_exports
),
heads AS (
  SELECT export_id,
    first(cells) FILTER (WHERE line_no = 1 AND cells[1] = 'Price') AS fields,
    first(cells) FILTER (WHERE line_no = 2 AND cells[1] = 'Ticker') AS tickers
  FROM lines GROUP BY export_id
),
data AS (
  SELECT export_id, line_no, TRY_CAST(substr(cells[1], 1, 10) AS DATE) AS date, cells
  FROM lines WHERE regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2}') AND TRY_CAST(substr(cells[1], 1, 10) AS DATE) IS NOT NULL
),
cells AS (
  SELECT export_id, date, i, fields[i] AS field, tickers[i] AS ticker,
         CASE WHEN trim(cells[i]) <> '' THEN TRY_CAST(trim(cells[i]) AS DOUBLE) END AS value,
         list_contains(fields, 'Adj Close') AS has_adj,
         len(list_filter(cells[2:], lambda c: trim(c) <> '')) AS n_values
  FROM (SELECT d.*, h.fields, h.tickers, unnest(range(2, len(d.cells) + 1)) AS i FROM data d JOIN heads h USING (export_id)) x
  WHERE i <= len(fields)
),
long AS (
  SELECT export_id, date, ticker, max(n_values) AS n_values,
    max(value) FILTER (WHERE field = 'Open') AS open,
    max(value) FILTER (WHERE field = 'High') AS high,
    max(value) FILTER (WHERE field = 'Low') AS low,
    max(value) FILTER (WHERE field = 'Close') AS close,
    CASE WHEN bool_or(has_adj) THEN max(value) FILTER (WHERE field = 'Adj Close')
         ELSE max(value) FILTER (WHERE field = 'Close') END AS adj_close,
    max(value) FILTER (WHERE field = 'Volume') AS volume
  FROM cells GROUP BY export_id, date, ticker
),
files AS (SELECT date, ticker, open, high, low, close, adj_close, volume FROM long WHERE n_values > 0)
