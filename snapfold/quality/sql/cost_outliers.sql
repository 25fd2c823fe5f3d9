WITH records AS (
  SELECT DISTINCT seq, id, journal_date, subscription, cost FROM registers
  WHERE cost IS NOT NULL AND subscription IN (SELECT subscription FROM subscriptions)
),
centred AS (SELECT *, median(cost) OVER (PARTITION BY subscription) AS median_cost FROM records)
SELECT *, greatest(median(abs(cost - median_cost)) OVER (PARTITION BY subscription), 1) AS spread
FROM centred
QUALIFY abs(cost - median_cost) > 10 * spread
