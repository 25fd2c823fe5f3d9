WITH folders AS (
  SELECT 'journal' AS store_name, journal_date AS folder_date FROM registers
  UNION ALL
  SELECT 'snapshots', snapshot_date FROM snapshots
)
SELECT store_name, folder_date, 'date=' || folder_date AS folder_name, count(*) AS row_count,
  folder_date = max(folder_date) OVER (PARTITION BY store_name) AS is_newest,
  folder_date > (SELECT max(snapshot_date) FROM snapshots) AS is_pending
FROM folders GROUP BY store_name, folder_date
