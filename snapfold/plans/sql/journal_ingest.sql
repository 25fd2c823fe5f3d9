SELECT line_id,
  id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  journal_date, j IS NULL AS is_broken
FROM ($parsed_lines)
