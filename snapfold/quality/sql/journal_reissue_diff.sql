WITH sides AS (
  SELECT *, true AS is_new FROM register_reissues
  UNION ALL
  SELECT *, false FROM registers WHERE journal_date IN (SELECT journal_date FROM register_reissues)
)
SELECT journal_date,
  id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  count(*) FILTER (NOT is_new) AS old_copies, count(*) FILTER (is_new) AS new_copies
FROM sides GROUP BY ALL HAVING old_copies <> new_copies
