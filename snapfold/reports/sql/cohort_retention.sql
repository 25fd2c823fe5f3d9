WITH cohorts AS (
  SELECT id, date_trunc('week', min(journal_date))::DATE AS cohort_week
  FROM registers WHERE id IS NOT NULL GROUP BY id
),
weeks AS (
  SELECT *,
    unnest(range(((SELECT max(journal_date) FROM registers) - cohort_week) // 7 + 1))::INT
      AS week_no
  FROM cohorts
),
states AS (
  SELECT cohort_week, week_no, active FROM weeks JOIN registers USING (id)
  WHERE journal_date <= cohort_week + 7 * week_no + 6
  QUALIFY row_number() OVER (PARTITION BY id, week_no ORDER BY journal_date DESC, seq DESC) = 1
)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(*) FILTER (active) AS active_ids,
  active_ids / cohort_size AS retention
FROM states GROUP BY cohort_week, week_no
