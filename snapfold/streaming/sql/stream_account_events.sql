WITH fresh AS (
  SELECT *, active IS TRUE AS running FROM (SELECT DISTINCT * FROM registers)
  WHERE id IS NOT NULL AND subscription IN (SELECT subscription FROM subscriptions)
  QUALIFY journal_date = max(journal_date) OVER (PARTITION BY id ORDER BY seq)
)
SELECT seq, id, journal_date,
  CASE WHEN lag(seq) OVER w IS NULL THEN 'opened'
    WHEN running < lag(running) OVER w THEN 'cancelled'
    WHEN running > lag(running) OVER w THEN 'reactivated'
    WHEN subscription <> lag(subscription) OVER w THEN 'plan_changed'
    WHEN cost IS DISTINCT FROM lag(cost) OVER w THEN 'repriced' END AS event_kind,
  subscription, cost, lag(subscription) OVER w AS old_subscription, lag(cost) OVER w AS old_cost
FROM fresh
WINDOW w AS (PARTITION BY id ORDER BY seq)
QUALIFY event_kind IS NOT NULL
