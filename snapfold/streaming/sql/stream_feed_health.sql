SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS row_count,
  count(*) FILTER (landed_at::DATE > journal_date) AS late_rows,
  count(*) - count(id) AS null_id_rows, count(*) - count(number_of_channels) AS unmatched_rows,
  min(journal_date) AS oldest_day
FROM registers LEFT JOIN subscriptions USING (subscription) GROUP BY hour_start
