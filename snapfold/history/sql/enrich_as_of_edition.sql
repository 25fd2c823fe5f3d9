WITH sound AS (
  SELECT edition_date FROM subscription_editions GROUP BY edition_date
  HAVING count(DISTINCT subscription) = count(*) AND count(number_of_channels) = count(*)
),
records AS (
  SELECT DISTINCT seq, id, journal_date, subscription,
    (SELECT max(s.edition_date) FROM sound s WHERE s.edition_date <= journal_date) AS edition_date
  FROM registers
)
SELECT r.*, row_id IS NOT NULL AS is_offered, number_of_channels
FROM records r LEFT JOIN subscription_editions USING (edition_date, subscription)
