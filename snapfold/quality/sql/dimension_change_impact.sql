WITH sound AS (
  SELECT edition_date FROM subscription_editions GROUP BY edition_date
  HAVING count(DISTINCT subscription) = count(*) AND count(number_of_channels) = count(*)
),
coming AS (FROM subscription_editions WHERE edition_date = (SELECT max(edition_date) FROM sound)),
new_extras AS (
  SELECT subscription, entry.extra AS extra, entry.amount AS amount
  FROM (
    SELECT subscription, unnest(extras) AS entry, generate_subscripts(extras, 1) AS place
    FROM coming
  )
  WHERE entry.extra IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY subscription, entry.extra ORDER BY place DESC) = 1
),
old_extras AS (
  SELECT subscription, unnest(map_keys(extras)) AS extra, unnest(map_values(extras)) AS amount
  FROM subscriptions
),
edits AS (
  SELECT subscription, count(*) FILTER (o.extra IS NULL) AS added,
    count(*) FILTER (n.extra IS NULL) AS removed,
    count(*) FILTER (o.extra = n.extra AND o.amount IS DISTINCT FROM n.amount) AS changed
  FROM old_extras o FULL JOIN new_extras n USING (subscription, extra) GROUP BY ALL
),
holders AS (
  SELECT subscription, count(*) AS accounts, count(*) FILTER (active) AS running FROM snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots) GROUP BY subscription
)
SELECT subscription,
  CASE WHEN o.subscription IS NULL THEN 'added' WHEN n.subscription IS NULL THEN 'removed'
    WHEN o.number_of_channels <> n.number_of_channels OR added + removed + changed > 0
    THEN 'changed' ELSE 'same' END AS change_kind,
  o.number_of_channels AS old_channels, n.number_of_channels AS new_channels,
  coalesce(added, 0)::INT AS extras_added, coalesce(removed, 0)::INT AS extras_removed,
  coalesce(changed, 0)::INT AS extras_changed,
  coalesce(accounts, 0) AS account_rows, coalesce(running, 0) AS active_rows
FROM subscriptions o FULL JOIN coming n USING (subscription)
LEFT JOIN edits USING (subscription) LEFT JOIN holders USING (subscription)
WHERE EXISTS (FROM sound)
