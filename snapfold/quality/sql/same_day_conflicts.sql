SELECT id, journal_date, count(*) AS row_count, count(DISTINCT seq) AS record_count,
  count(DISTINCT
    (active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date)
  ) AS image_count,
  max(seq) AS winner_seq,
  CASE WHEN image_count > 1 THEN 'conflict' WHEN record_count > 1 THEN 'resent'
    ELSE 'stored_twice' END AS conflict_kind
FROM registers WHERE id IS NOT NULL GROUP BY id, journal_date HAVING count(*) > 1
