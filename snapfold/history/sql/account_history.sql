WITH days AS (
  SELECT * FROM registers JOIN subscriptions USING (subscription) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, journal_date ORDER BY seq DESC) = 1
),
openings AS (
  SELECT * FROM days
  WINDOW w AS (PARTITION BY id ORDER BY journal_date)
  QUALIFY lag(subscription) OVER w IS DISTINCT FROM subscription
    OR lag(active) OVER w IS DISTINCT FROM active
    OR lag(cost) OVER w IS DISTINCT FROM cost
)
SELECT id, (row_number() OVER w)::INT AS period_no, journal_date AS valid_from,
  lead(journal_date) OVER w AS valid_to, active, subscription, cost, number_of_channels
FROM openings
WINDOW w AS (PARTITION BY id ORDER BY journal_date)
