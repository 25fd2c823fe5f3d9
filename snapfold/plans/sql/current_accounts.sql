SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  journal_date, seq, number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json
FROM registers JOIN subscriptions USING (subscription)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
