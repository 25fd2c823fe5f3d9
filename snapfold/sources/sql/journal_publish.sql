SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  journal_date
FROM (
  SELECT * FROM register_reissues
  UNION ALL
  SELECT * FROM registers WHERE journal_date NOT IN (SELECT journal_date FROM register_reissues)
)
