WITH records AS ($parsed_lines),
used AS (
  SELECT id AS account, journal_date, line_id, j ->> 'promo_code' AS promo_code
  FROM records JOIN subscriptions USING (subscription)
)
SELECT snapshot_date, id, active, subscription, customer_first_name, customer_last_name, cost,
  start_date, end_date, number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json, promo_code
FROM snapshots LEFT JOIN used ON account IS NOT DISTINCT FROM id AND journal_date <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY journal_date DESC, line_id DESC) = 1
