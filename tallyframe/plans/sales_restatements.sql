-- Each sale month's total over the deliveries that counted at the end of each report month.
WITH reports AS (
  SELECT DISTINCT date_trunc('month', received_at)::DATE AS report_month FROM shop_ledger
), books AS (
  SELECT report_month, source_file, max(received_at) AS received_at
  FROM reports JOIN shop_ledger ON received_at < report_month + INTERVAL 1 MONTH GROUP BY report_month, source_file
), latest AS (
  SELECT DISTINCT report_month, source_file, line_no, line FROM books JOIN shop_ledger USING (source_file, received_at)
), fields AS (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM latest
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
SELECT report_month, date_trunc('month', sale_date)::DATE AS sale_month, sum(amount) AS total, count(*)::BIGINT AS lines
FROM sales WHERE status = 'ok' AND sale_date IS NOT NULL AND isfinite(amount) GROUP BY ALL
