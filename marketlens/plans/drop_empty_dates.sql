-- Download lines with at least one non-empty cell, per file.
WITH lines AS (
  SELECT export_id, string_split(regexp_replace(line, '\r$', ''), ',') AS cells FROM bar_exports
)
SELECT export_id, TRY_CAST(substr(cells[1], 1, 10) AS DATE) AS date,
       CAST(len(list_filter(cells[2:], lambda c: trim(c) <> '')) AS INTEGER) AS n_values
FROM lines
WHERE regexp_matches(cells[1], '^\d{4}-\d{2}-\d{2}') AND TRY_CAST(substr(cells[1], 1, 10) AS DATE) IS NOT NULL
  AND len(list_filter(cells[2:], lambda c: trim(c) <> '')) > 0
