WITH calendar AS (
  SELECT unnest(generate_series(min(journal_date), max(journal_date), INTERVAL 1 DAY))::DATE AS day
  FROM registers
),
states AS (
  SELECT day, id, subscription, active, cost FROM registers JOIN calendar ON journal_date <= day
  WHERE id IS NOT NULL AND subscription IN (SELECT subscription FROM subscriptions)
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY journal_date DESC, seq DESC) = 1
),
grid AS (SELECT subscription, unnest((SELECT list(day) FROM calendar)) AS day FROM subscriptions)
SELECT day AS state_date, subscription, count(id) AS account_count,
  count(*) FILTER (active) AS active_count,
  coalesce(sum(cost) FILTER (active), 0)::BIGINT AS active_cost
FROM grid LEFT JOIN states USING (day, subscription) GROUP BY ALL
