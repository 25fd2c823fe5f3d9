SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  journal_date
FROM ($parsed_lines)
