WITH days AS (
  SELECT * FROM registers
  WHERE id IS NOT NULL AND active IS NOT NULL
    AND subscription IN (SELECT subscription FROM subscriptions)
  QUALIFY row_number() OVER (PARTITION BY id, journal_date ORDER BY seq DESC) = 1
),
accounts AS (
  SELECT subscription, journal_date AS started, (
    SELECT min(later.journal_date) FROM days later
    WHERE later.id = d.id AND later.journal_date > d.journal_date AND NOT later.active
  ) AS cancelled
  FROM days d WHERE active QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date) = 1
),
exits AS (
  SELECT subscription,
    (coalesce(cancelled, (SELECT max(journal_date) FROM registers)) - started)::INT
      AS duration_days,
    count(cancelled) AS cancelled_ids, count(*) - count(cancelled) AS censored_ids
  FROM accounts GROUP BY subscription, duration_days
),
risks AS (
  SELECT subscription, duration_days,
    (sum(cancelled_ids + censored_ids)
      OVER (PARTITION BY subscription ORDER BY duration_days DESC))::BIGINT AS at_risk,
    cancelled_ids, censored_ids
  FROM exits
)
SELECT *, product(1 - cancelled_ids / at_risk)
  OVER (PARTITION BY subscription ORDER BY duration_days) AS survival
FROM risks
