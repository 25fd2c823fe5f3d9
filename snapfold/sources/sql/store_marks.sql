WITH mark AS (SELECT max(snapshot_date) FROM snapshots)
SELECT (FROM mark) AS latest_snapshot_date, max(journal_date) AS latest_journal_date,
  count(DISTINCT journal_date) FILTER (journal_date > (FROM mark)) AS pending_days,
  count(*) FILTER (journal_date > (FROM mark)) AS pending_records
FROM ($parsed_lines)
