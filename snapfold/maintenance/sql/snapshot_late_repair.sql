WITH winners AS (
  SELECT *,
    (SELECT min(snapshot_date) FROM snapshots WHERE snapshot_date >= journal_date) AS due_version
  FROM registers JOIN subscriptions USING (subscription)
  WHERE journal_date <= (SELECT max(snapshot_date) FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
),
stored AS (
  SELECT id FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
)
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  number_of_channels, journal_date, due_version,
  if(EXISTS (FROM stored s WHERE s.id IS NOT DISTINCT FROM w.id), 'replaced', 'inserted')
    AS row_action
FROM winners w WHERE landed_at::DATE > due_version
