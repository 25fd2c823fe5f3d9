WITH ranked AS (
  SELECT * EXCLUDE (extras, snapshot_date),
    to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json,
    dense_rank() OVER (ORDER BY snapshot_date DESC) AS age
  FROM snapshots
),
newer AS (SELECT * EXCLUDE (age) FROM ranked WHERE age = 1),
older AS (SELECT * EXCLUDE (age) FROM ranked WHERE age = 2)
SELECT 'only_old' AS side, * FROM (FROM older EXCEPT ALL FROM newer)
UNION ALL
SELECT 'only_new', * FROM (FROM newer EXCEPT ALL FROM older)
