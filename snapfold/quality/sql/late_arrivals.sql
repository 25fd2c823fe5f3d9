WITH records AS (
  SELECT DISTINCT seq, journal_date, landed_at::DATE AS landed_on,
    greatest(landed_at::DATE - journal_date, 0)::INT AS delay,
    (SELECT min(snapshot_date) FROM snapshots WHERE snapshot_date >= journal_date) AS due_version
  FROM registers
)
SELECT journal_date, count(*) AS record_count, count(*) FILTER (delay > 0) AS late_records,
  list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
  max(delay) AS max_delay_days, due_version,
  count(*) FILTER (landed_on > due_version) AS missed_records
FROM records GROUP BY journal_date, due_version
