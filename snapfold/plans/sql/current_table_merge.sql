WITH batches AS (
  SELECT id, cost, date_trunc('month', landed_at)::DATE AS batch_month,
    dense_rank() OVER (PARTITION BY id ORDER BY journal_date, seq) AS age
  FROM registers WHERE subscription IN (SELECT subscription FROM subscriptions)
  QUALIFY row_number() OVER (PARTITION BY id, batch_month ORDER BY journal_date DESC, seq DESC) = 1
),
compared AS (
  SELECT *, max(age) OVER (
    PARTITION BY id ORDER BY batch_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS stored_age
  FROM batches
),
actions AS (
  SELECT batch_month, count(*) FILTER (stored_age IS NULL) AS inserted_keys,
    count(*) FILTER (age > stored_age) AS replaced_keys,
    count(*) FILTER (age <= stored_age) AS stale_keys
  FROM compared GROUP BY batch_month
),
states AS (
  SELECT a.*, b.cost FROM actions a JOIN batches b ON b.batch_month <= a.batch_month
  QUALIFY row_number() OVER (PARTITION BY a.batch_month, id ORDER BY age DESC) = 1
)
SELECT * EXCLUDE (cost), count(*) AS table_rows, coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM states GROUP BY ALL
