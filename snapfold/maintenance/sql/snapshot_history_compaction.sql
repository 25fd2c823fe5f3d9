WITH versions AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM snapshots)
),
numbered AS (
  SELECT * EXCLUDE (extras),
    to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json
  FROM snapshots JOIN versions USING (snapshot_date)
),
islands AS (
  SELECT *, n - row_number() OVER (
    PARTITION BY id, active, subscription, customer_first_name, customer_last_name, cost,
      start_date, end_date, number_of_channels, extras_json
    ORDER BY n
  ) AS island
  FROM numbered
),
runs AS (
  SELECT * EXCLUDE (snapshot_date, n), min(snapshot_date) AS valid_from, max(n) AS last_n,
    count(*)::INT AS size
  FROM islands GROUP BY ALL
)
SELECT runs.* EXCLUDE (island, last_n, size), snapshot_date AS valid_to, size AS version_count
FROM runs LEFT JOIN versions ON n = last_n + 1
