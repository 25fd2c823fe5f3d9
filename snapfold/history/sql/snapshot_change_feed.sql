WITH versions AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM snapshots)
),
numbered AS (
  SELECT * REPLACE (list_sort(map_entries(extras)) AS extras)
  FROM snapshots JOIN versions USING (snapshot_date)
),
pairs AS (
  SELECT coalesce(b.n, a.n + 1) AS n, coalesce(a.id, b.id) AS id,
    CASE WHEN a.n IS NULL THEN 'insert' WHEN b.n IS NULL THEN 'delete' ELSE 'update' END
      AS change_kind,
    CASE WHEN change_kind = 'update' THEN concat_ws(',',
      if(a.active IS DISTINCT FROM b.active, 'active', NULL),
      if(a.subscription IS DISTINCT FROM b.subscription, 'subscription', NULL),
      if(a.customer_first_name IS DISTINCT FROM b.customer_first_name, 'customer_first_name', NULL),
      if(a.customer_last_name IS DISTINCT FROM b.customer_last_name, 'customer_last_name', NULL),
      if(a.cost IS DISTINCT FROM b.cost, 'cost', NULL),
      if(a.start_date IS DISTINCT FROM b.start_date, 'start_date', NULL),
      if(a.end_date IS DISTINCT FROM b.end_date, 'end_date', NULL),
      if(a.number_of_channels IS DISTINCT FROM b.number_of_channels, 'number_of_channels', NULL),
      if(a.extras IS DISTINCT FROM b.extras, 'extras', NULL)
    ) END AS changed_columns,
    a.subscription AS old_subscription, b.subscription AS new_subscription,
    a.cost AS old_cost, b.cost AS new_cost
  FROM numbered a FULL JOIN numbered b ON a.id IS NOT DISTINCT FROM b.id AND a.n + 1 = b.n
)
SELECT * EXCLUDE (n) FROM versions JOIN pairs USING (n) WHERE changed_columns IS DISTINCT FROM ''
