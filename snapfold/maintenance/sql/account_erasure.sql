WITH closed AS (
  SELECT id FROM snapshots AS newest
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
    AND NOT active AND end_date < snapshot_date
    AND NOT EXISTS (FROM registers WHERE id = newest.id AND journal_date > snapshot_date)
),
stored AS (
  SELECT *, 'journal' AS store_name, journal_date AS folder_date FROM registers
  UNION ALL BY NAME
  SELECT *, 'snapshots' AS store_name, snapshot_date AS folder_date FROM snapshots
),
flagged AS (SELECT *, coalesce(id IN (FROM closed), false) AS is_erased FROM stored)
SELECT store_name, folder_date, id, active, subscription,
  CASE WHEN NOT is_erased THEN customer_first_name END AS customer_first_name,
  CASE WHEN NOT is_erased THEN customer_last_name END AS customer_last_name,
  cost, start_date, end_date, number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json, is_erased
FROM flagged
