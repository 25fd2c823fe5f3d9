SELECT seq, id, journal_date, row_number() OVER newest_first AS recency,
  count(*) OVER (PARTITION BY id) AS key_records,
  lag(journal_date) OVER newest_first AS superseded_on
FROM (SELECT DISTINCT seq, id, journal_date FROM registers)
WINDOW newest_first AS (PARTITION BY id ORDER BY journal_date DESC, seq DESC)
