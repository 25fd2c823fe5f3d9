WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) AS place,
    coalesce(subscription IN (SELECT subscription FROM subscriptions), false) AS has_plan
  FROM (SELECT DISTINCT * FROM registers WHERE id IS NOT NULL)
),
kept AS (
  SELECT * FROM ranked WHERE has_plan QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
)
SELECT id, n.journal_date AS newest_date, n.subscription AS newest_subscription,
  n.active AS newest_active, k.journal_date AS kept_date, k.subscription AS kept_subscription,
  k.active AS kept_active,
  coalesce(k.place - 1, (SELECT max(place) FROM ranked r WHERE r.id = n.id)) AS hidden_records
FROM ranked n LEFT JOIN kept k USING (id) WHERE n.place = 1 AND NOT n.has_plan
