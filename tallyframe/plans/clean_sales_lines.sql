-- Every ledger line typed, with its status.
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
SELECT source_file, line_no, received_at, status,
       CASE WHEN status <> 'bad_line' THEN shop END AS shop,
       CASE WHEN status <> 'bad_line' THEN category END AS category,
       CASE WHEN status = 'ok' THEN amount END AS amount,
       CASE WHEN status <> 'bad_line' THEN sale_date END AS sale_date
FROM sales
