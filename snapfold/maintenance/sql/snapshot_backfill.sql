WITH calendar AS (
  SELECT unnest(generate_series(min(journal_date), max(journal_date), INTERVAL 1 DAY))::DATE AS day
  FROM registers
)
SELECT day AS snapshot_date, id, active, subscription, cost, number_of_channels
FROM registers JOIN subscriptions USING (subscription) JOIN calendar ON journal_date <= day
WHERE isodow(day) = 5 OR day = (SELECT max(journal_date) FROM registers)
QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY journal_date DESC, seq DESC) = 1
