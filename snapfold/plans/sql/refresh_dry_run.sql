WITH records AS ($parsed_lines),
stored AS (SELECT id FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots))
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json,
  journal_date,
  CASE WHEN row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, line_id DESC) > 1
      THEN 'superseded'
    WHEN EXISTS (FROM stored WHERE stored.id IS NOT DISTINCT FROM records.id) THEN 'replaced'
    ELSE 'inserted' END AS row_action
FROM records JOIN subscriptions USING (subscription)
WHERE journal_date > ALL (SELECT snapshot_date FROM snapshots)
