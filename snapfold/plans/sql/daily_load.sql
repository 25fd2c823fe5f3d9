WITH sound AS (
  SELECT edition_date FROM subscription_editions GROUP BY edition_date
  HAVING count(DISTINCT subscription) = count(*) AND count(number_of_channels) = count(*)
),
dimension AS (
  SELECT subscription, number_of_channels FROM subscription_editions
  WHERE edition_date = (SELECT max(edition_date) FROM sound)
  UNION ALL
  SELECT subscription, number_of_channels FROM subscriptions WHERE NOT EXISTS (FROM sound)
),
journal AS (
  SELECT * FROM register_reissues
  UNION ALL
  SELECT * FROM registers WHERE journal_date NOT IN (SELECT journal_date FROM register_reissues)
),
candidates AS (
  SELECT * FROM journal JOIN dimension USING (subscription)
  WHERE journal_date > (SELECT max(snapshot_date) FROM snapshots)
  UNION ALL BY NAME
  SELECT * FROM snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshots)
)
SELECT id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  number_of_channels,
  greatest((SELECT max(snapshot_date) FROM snapshots), (SELECT max(journal_date) FROM journal))
    AS snapshot_date,
  seq IS NULL AS is_carried
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY journal_date DESC, seq DESC) = 1
