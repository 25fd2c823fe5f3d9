WITH holdings AS (
  SELECT snapshot_date, subscription, unnest(map_keys(extras)) AS extra_name,
    unnest(map_values(extras)) AS written
  FROM snapshots WHERE active
),
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(written, '[0-9]{1,9}') THEN written::BIGINT END AS amount
  FROM holdings
)
SELECT snapshot_date, extra_name, count(*) AS active_rows,
  count(DISTINCT subscription) AS plan_count, coalesce(sum(amount), 0)::BIGINT AS total_amount,
  count(*) - count(amount) AS unreadable_rows
FROM amounts GROUP BY ALL
