WITH steps AS (
  SELECT id, lag(subscription) OVER w AS from_subscription, subscription AS to_subscription,
    sign(number_of_channels - lag(number_of_channels) OVER w) AS trend
  FROM registers JOIN subscriptions USING (subscription) WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY journal_date, seq)
)
SELECT from_subscription, to_subscription, count(*) AS move_count, count(DISTINCT id) AS id_count,
  count(*) / sum(count(*)) OVER (PARTITION BY from_subscription) AS move_share,
  CASE trend WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'level' END AS direction
FROM steps WHERE from_subscription <> to_subscription
GROUP BY from_subscription, to_subscription, trend
