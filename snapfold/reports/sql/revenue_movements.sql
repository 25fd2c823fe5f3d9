WITH versions AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM snapshots)
),
amounts AS (
  SELECT id, n, active IS TRUE AS running, if(running, coalesce(cost, 0), 0) AS amount
  FROM snapshots JOIN versions USING (snapshot_date) WHERE id IS NOT NULL
)
SELECT snapshot_date,
  CASE WHEN a.id IS NULL THEN 'new' WHEN NOT a.running THEN 'returned'
    WHEN b.id IS NULL THEN 'lost' WHEN NOT b.running THEN 'cancelled'
    WHEN b.amount > a.amount THEN 'raised' WHEN b.amount < a.amount THEN 'lowered'
    ELSE 'unchanged' END AS movement,
  count(*) AS id_count, coalesce(sum(a.amount), 0)::BIGINT AS old_amount,
  coalesce(sum(b.amount), 0)::BIGINT AS new_amount, new_amount - old_amount AS amount_change
FROM amounts a FULL JOIN amounts b ON a.id = b.id AND a.n + 1 = b.n
JOIN versions v ON v.n = coalesce(b.n, a.n + 1)
WHERE v.n > 1 AND (a.running OR b.running) GROUP BY snapshot_date, movement
