WITH candidates AS (
  SELECT * FROM registers JOIN subscriptions USING (subscription)
  WHERE journal_date > (SELECT max(snapshot_date) FROM snapshots)
  UNION ALL BY NAME
  SELECT * FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
),
target AS (SELECT max(journal_date) FROM registers),
history AS (
  SELECT snapshot_date, subscription, active, cost FROM snapshots
  UNION ALL
  SELECT (FROM target), subscription, active, cost FROM candidates
  WHERE (FROM target) > (SELECT max(snapshot_date) FROM snapshots)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
)
SELECT snapshot_date, subscription, count(*) AS row_count, count(*) FILTER (active) AS active_rows,
  coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM history GROUP BY ALL
