-- Ledger lines (file, line number) stored in more than one row.
SELECT source_file, line_no, count(*)::BIGINT AS copies, count(DISTINCT received_at)::BIGINT AS deliveries
FROM shop_ledger GROUP BY source_file, line_no HAVING count(*) > 1
