SELECT snapshot_date, subscription, grouping(subscription) = 1 AS is_total,
  count(*) AS account_rows, count(*) FILTER (active) AS active_rows,
  coalesce(sum(cost) FILTER (active), 0)::BIGINT AS active_cost,
  median(cost) FILTER (active) AS median_cost
FROM snapshots GROUP BY snapshot_date, ROLLUP (subscription)
