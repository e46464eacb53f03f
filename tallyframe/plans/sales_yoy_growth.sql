-- Yearly totals per shop and category against the previous calendar year.
WITH fields AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM shop_ledger
), classified AS (
  SELECT *, len(f) = 4 AS four,
         regexp_replace(replace(f[4], ',', '.'), '^[\x01-\x20]+|[\x01-\x20]+$', '', 'g') AS amt
  FROM fields
), parsed AS (
  SELECT *,
    CASE WHEN NOT four THEN 'bad_line'
         WHEN regexp_full_match(amt, '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN 'ok' ELSE 'bad_amount' END AS status,
    CASE WHEN four THEN lower(f[2]) END AS shop,
    CASE WHEN four THEN lower(f[3]) END AS category,
    CASE WHEN four THEN f[1] END AS date_text
  FROM classified
), sales AS (
  SELECT *, TRY_CAST(regexp_replace(amt, '[fFdD]$', '') AS DOUBLE) AS amount,
         CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS sale_date
  FROM parsed
)
SELECT y.shop, y.category, y.year, y.total, p.total AS prev_total,
       CASE WHEN p.total <> 0 THEN y.total / p.total - 1 END AS growth
FROM (SELECT shop, category, year(sale_date)::INTEGER AS year, sum(amount) AS total FROM sales
      WHERE status = 'ok' AND sale_date IS NOT NULL GROUP BY ALL) y
LEFT JOIN (SELECT shop, category, year(sale_date)::INTEGER AS year, sum(amount) AS total FROM sales
      WHERE status = 'ok' AND sale_date IS NOT NULL GROUP BY ALL) p
  ON p.shop = y.shop AND p.category = y.category AND p.year = y.year - 1
