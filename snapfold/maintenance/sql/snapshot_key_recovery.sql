WITH versions AS (SELECT DISTINCT snapshot_date AS version FROM snapshots),
sightings AS (
  SELECT *, journal_date AS day, 'journal' AS restored_from
  FROM registers JOIN subscriptions USING (subscription)
  UNION ALL BY NAME
  SELECT *, snapshot_date AS day, snapshot_date AS held_on, 'snapshot' AS restored_from FROM snapshots
)
SELECT version AS snapshot_date, id, active, subscription, customer_first_name, customer_last_name,
  cost, start_date, end_date, number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json,
  max(held_on) OVER (PARTITION BY version, id) AS last_version, restored_from
FROM versions JOIN sightings ON day <= version
QUALIFY last_version IS DISTINCT FROM version
  AND row_number() OVER (PARTITION BY version, id ORDER BY day DESC, held_on, seq DESC) = 1
