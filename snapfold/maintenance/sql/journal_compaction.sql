SELECT DISTINCT seq,
  id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date,
  journal_date
FROM registers
QUALIFY journal_date > (SELECT max(snapshot_date) FROM snapshots)
  OR row_number() OVER (
    PARTITION BY id, subscription, journal_date > (SELECT max(snapshot_date) FROM snapshots)
    ORDER BY journal_date DESC, seq DESC
  ) = 1
