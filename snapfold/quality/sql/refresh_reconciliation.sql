WITH inputs AS (
  SELECT id, subscription, journal_date, seq,
    coalesce(subscription IN (SELECT subscription FROM subscriptions), false) AS usable
  FROM registers WHERE journal_date > (SELECT max(snapshot_date) FROM snapshots)
  UNION ALL
  SELECT id, subscription, NULL, NULL, true
  FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, usable ORDER BY journal_date DESC, seq DESC) AS n
  FROM inputs
)
SELECT subscription, count(*) FILTER (seq IS NULL) AS previous_rows, count(seq) AS delta_rows,
  count(*) FILTER (NOT usable) AS dropped_rows, count(*) FILTER (usable) AS combined_rows,
  count(*) FILTER (usable AND n = 1) AS kept_rows,
  count(*) FILTER (usable AND n > 1) AS superseded_rows
FROM ranked GROUP BY subscription
