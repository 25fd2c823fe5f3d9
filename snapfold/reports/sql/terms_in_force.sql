WITH terms AS (
  SELECT subscription, start_date, end_date, cost,
    snapshot_date + unnest(range(1, 366))::INT AS term_date
  FROM snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
    AND active AND start_date <= end_date
)
SELECT term_date, subscription,
  count(*) FILTER (term_date BETWEEN start_date AND end_date) AS running_terms,
  coalesce(sum(cost) FILTER (term_date BETWEEN start_date AND end_date), 0)::BIGINT AS running_cost,
  count(*) FILTER (term_date = end_date) AS ending_terms,
  coalesce(sum(cost) FILTER (term_date = end_date), 0)::BIGINT AS ending_cost
FROM terms GROUP BY term_date, subscription
