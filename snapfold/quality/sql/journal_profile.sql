WITH texts AS (
  SELECT journal_date, COLUMNS(* EXCLUDE (journal_date, seq, landed_at))::VARCHAR FROM registers
),
frequencies AS (
  SELECT journal_date, field_name, content, count(*) AS n
  FROM texts UNPIVOT INCLUDE NULLS (content FOR field_name IN (
    id, active, subscription, customer_first_name, customer_last_name, cost, start_date, end_date
  ))
  GROUP BY ALL
)
SELECT journal_date, field_name, sum(n)::BIGINT AS row_count,
  coalesce(max(n) FILTER (content IS NULL), 0) AS null_count, count(content) AS distinct_count,
  first(content ORDER BY n DESC, content) FILTER (content IS NOT NULL) AS top_value,
  coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count
FROM frequencies GROUP BY journal_date, field_name
