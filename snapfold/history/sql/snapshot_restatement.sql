WITH records AS (
  SELECT * FROM registers
  WHERE journal_date <= '2025-02-28' AND subscription IN (SELECT subscription FROM subscriptions)
),
f AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
),
k AS (
  SELECT * FROM records WHERE landed_at < '2025-03-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
)
SELECT f.id,
  k.seq AS known_seq, k.subscription AS known_subscription,
  k.active AS known_active, k.cost AS known_cost,
  f.seq AS final_seq, f.subscription AS final_subscription,
  f.active AS final_active, f.cost AS final_cost,
  k.subscription IS DISTINCT FROM f.subscription OR k.active IS DISTINCT FROM f.active
    OR k.cost IS DISTINCT FROM f.cost AS is_restated
FROM f LEFT JOIN k ON f.id IS NOT DISTINCT FROM k.id
