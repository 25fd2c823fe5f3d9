WITH versions AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM snapshots)
),
members AS (SELECT id, n FROM snapshots JOIN versions USING (snapshot_date) WHERE id IS NOT NULL),
counts AS (
  SELECT snapshot_date, n, count(*) AS row_count, count(*) - count(id) AS null_id_rows,
    count(*) FILTER (subscription NOT IN (SELECT subscription FROM subscriptions))
      AS unknown_plan_rows,
    count(*) FILTER (end_date < start_date) AS reversed_term_rows
  FROM snapshots JOIN versions USING (snapshot_date) GROUP BY snapshot_date, n
),
absent AS (
  SELECT v.n, m.id, m.n AS seen FROM versions v JOIN members m ON m.n < v.n
  WHERE NOT EXISTS (FROM members here WHERE here.id = m.id AND here.n = v.n)
),
debuts AS (SELECT min(n) AS n FROM members GROUP BY id)
SELECT snapshot_date, row_count, null_id_rows,
  (SELECT count(*) FROM debuts d WHERE d.n = c.n) AS new_ids,
  (SELECT count(*) FROM absent a WHERE a.n = c.n AND seen = c.n - 1) AS lost_ids,
  (SELECT count(DISTINCT id) FROM absent a WHERE a.n = c.n) AS missing_ids,
  unknown_plan_rows, reversed_term_rows, NOT EXISTS (FROM absent a WHERE a.n = c.n) AS passed
FROM counts c
