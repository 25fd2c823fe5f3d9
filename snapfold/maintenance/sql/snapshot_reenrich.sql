WITH paired AS (
  SELECT id, subscription, s.number_of_channels AS had, p.number_of_channels AS offered,
    list_sort(map_entries(s.extras)) AS had_extras,
    list_sort(map_entries(p.extras)) AS offered_extras
  FROM snapshots s LEFT JOIN subscriptions p USING (subscription)
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
)
SELECT id, subscription, coalesce(offered, had) AS number_of_channels,
  to_json(map_from_entries(if(offered IS NULL, had_extras, offered_extras)))::VARCHAR
    AS extras_json,
  CASE WHEN offered IS NULL THEN 'retired'
    WHEN offered = had AND offered_extras IS NOT DISTINCT FROM had_extras THEN 'current'
    ELSE 'updated' END AS plan_status
FROM paired
