WITH calendar AS (
  SELECT unnest(generate_series(min(journal_date), max(journal_date), INTERVAL 1 DAY))::DATE AS day
  FROM registers
),
sizes AS (
  SELECT day, count(seq) AS row_count, count(DISTINCT id) AS id_count
  FROM calendar LEFT JOIN registers ON journal_date = day GROUP BY day
),
gaps AS (SELECT *, sum(row_count) OVER (ORDER BY day) AS gap FROM sizes)
SELECT day AS journal_date, row_count, id_count,
  if(row_count = 0, count(*) OVER (PARTITION BY gap) - 1, 0)::INT AS gap_days,
  (SELECT s.row_count FROM sizes s WHERE s.day = g.day - 7) AS week_before_rows
FROM gaps g
