WITH records AS ($parsed_lines),
candidates AS (
  SELECT * FROM records JOIN subscriptions USING (subscription)
  WHERE journal_date > (SELECT max(snapshot_date) FROM snapshots)
  UNION ALL BY NAME
  SELECT * FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
)
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json,
  greatest((SELECT max(snapshot_date) FROM snapshots), (SELECT max(journal_date) FROM records))
    AS snapshot_date
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, line_id DESC) = 1
