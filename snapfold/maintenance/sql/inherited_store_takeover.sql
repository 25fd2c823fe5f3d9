WITH marks AS (
  SELECT coalesce((SELECT max(snapshot_date) FROM snapshots), min(journal_date) - 1) AS mark,
    max(journal_date) AS last_day
  FROM registers
),
days AS (
  SELECT *, unnest(generate_series(mark + 1, last_day, INTERVAL 1 DAY))::DATE AS version FROM marks
),
added AS (FROM days WHERE isodow(version) = 5 OR version = last_day),
candidates AS (
  FROM added JOIN registers ON journal_date > mark AND journal_date <= version
  JOIN subscriptions USING (subscription)
  UNION ALL BY NAME
  FROM added JOIN snapshots ON snapshot_date = mark
  UNION ALL BY NAME
  SELECT *, snapshot_date AS version FROM snapshots
)
SELECT version AS snapshot_date, id, active, subscription, customer_first_name, customer_last_name,
  cost, start_date, end_date, number_of_channels,
  to_json(map_from_entries(list_sort(map_entries(extras))))::VARCHAR AS extras_json
FROM candidates
QUALIFY row_number() OVER (PARTITION BY version, id ORDER BY journal_date DESC, seq DESC) = 1
