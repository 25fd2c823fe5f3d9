WITH journals AS (
  SELECT 'old' AS side, * FROM registers
  UNION ALL
  SELECT 'new', * FROM register_reissues
  UNION ALL
  SELECT 'new', * FROM registers
  WHERE journal_date NOT IN (SELECT journal_date FROM register_reissues)
),
winners AS (
  SELECT *,
    (active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date)
      AS image
  FROM journals WHERE subscription IN (SELECT subscription FROM subscriptions)
  QUALIFY row_number() OVER (PARTITION BY side, id ORDER BY journal_date DESC, seq DESC) = 1
)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END
    AS change_kind,
  o.journal_date AS old_journal_date, o.subscription AS old_subscription,
  o.active AS old_active, o.cost AS old_cost,
  n.journal_date AS new_journal_date, n.subscription AS new_subscription,
  n.active AS new_active, n.cost AS new_cost
FROM (FROM winners WHERE side = 'old') o
FULL JOIN (FROM winners WHERE side = 'new') n ON o.id IS NOT DISTINCT FROM n.id
WHERE o.image IS DISTINCT FROM n.image
