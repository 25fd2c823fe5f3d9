SELECT (row_number() OVER (ORDER BY id NULLS FIRST))::INT AS row_no,
  * EXCLUDE (extras, snapshot_date),
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json
FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
QUALIFY row_no <= 1000
