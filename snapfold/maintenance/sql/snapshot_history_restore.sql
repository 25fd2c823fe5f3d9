SELECT * EXCLUDE (extras, snapshot_date),
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json,
  snapshot_date
FROM snapshots
