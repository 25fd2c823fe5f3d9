WITH candidates AS (
  SELECT * FROM registers JOIN subscriptions USING (subscription)
  WHERE journal_date > (SELECT max(snapshot_date) FROM snapshots)
  UNION ALL BY NAME
  SELECT * FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
),
sides AS (
  SELECT 'upsert' AS side, * FROM candidates
  UNION ALL BY NAME
  SELECT 'rebuild' AS side, * FROM registers JOIN subscriptions USING (subscription)
),
winners AS (
  SELECT side, id, subscription, cost,
    (active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date)
      AS image,
    (number_of_channels, list_sort(map_entries(extras))) AS terms
  FROM sides
  QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY journal_date DESC, seq DESC) = 1
)
SELECT coalesce(u.id, r.id) AS id,
  CASE WHEN r.side IS NULL THEN 'only_upsert'
    WHEN u.side IS NULL THEN 'only_rebuild'
    WHEN u.image IS DISTINCT FROM r.image THEN 'record'
    WHEN u.terms IS DISTINCT FROM r.terms THEN 'plan_terms' END AS drift_kind,
  u.subscription AS upsert_subscription, r.subscription AS rebuild_subscription,
  u.cost AS upsert_cost, r.cost AS rebuild_cost
FROM (FROM winners WHERE side = 'upsert') u
FULL JOIN (FROM winners WHERE side = 'rebuild') r ON u.id IS NOT DISTINCT FROM r.id
WHERE drift_kind IS NOT NULL
