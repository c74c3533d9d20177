WITH given AS (
  SELECT 'model_family' AS column_name, model_family AS value FROM listings
  UNION ALL SELECT 'condition', condition FROM listings
  UNION ALL SELECT 'seller', seller FROM listings
), counted AS (
  SELECT column_name, value, count(*) AS n, lower(regexp_replace(value, '\s+', '', 'g')) AS plain, regexp_replace(value, '[^0-9]+', '', 'g') AS digits
  FROM given WHERE value IS NOT NULL GROUP BY ALL
), near AS (
  SELECT a.column_name, a.value, b.value AS suggestion, a.n AS value_rows, b.n AS suggestion_rows, levenshtein(a.plain, b.plain) AS distance
  FROM counted a JOIN counted b ON a.column_name = b.column_name AND a.digits = b.digits AND b.n >= 4 * a.n AND a.value <> b.value
  WHERE abs(length(a.plain) - length(b.plain)) <= 1 AND levenshtein(a.plain, b.plain) <= 1
)
SELECT column_name, value, suggestion, value_rows, suggestion_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name, value ORDER BY distance, suggestion_rows DESC, suggestion) AS place FROM near
) WHERE place = 1
