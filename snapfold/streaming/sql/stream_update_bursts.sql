WITH pauses AS (
  SELECT id, landed_at, active,
    landed_at > lag(landed_at) OVER (PARTITION BY id ORDER BY landed_at) + INTERVAL 30 MINUTE
      AS is_long
  FROM registers WHERE id IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (is_long) OVER (PARTITION BY id ORDER BY landed_at) AS burst FROM pauses
)
SELECT id, min(landed_at) AS burst_start, max(landed_at) AS burst_end, count(*) AS row_count,
  count(*) FILTER (NOT active) AS inactive_rows
FROM numbered GROUP BY id, burst HAVING count(*) >= 3
