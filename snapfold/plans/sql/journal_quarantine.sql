SELECT line_id, journal_date,
  CASE WHEN j IS NULL THEN 'broken'
    WHEN (id IS NULL AND (j ->> 'id') IS NOT NULL)
      OR (cost IS NULL AND (j ->> 'cost') IS NOT NULL)
      OR (active IS NULL AND (j ->> 'active') IS NOT NULL)
      OR (start_date IS NULL AND (j ->> 'start_date') IS NOT NULL)
      OR (end_date IS NULL AND (j ->> 'end_date') IS NOT NULL) THEN 'bad_field'
    WHEN id IS NULL THEN 'no_id'
    WHEN subscription IS NULL THEN 'no_plan'
    WHEN subscription NOT IN (SELECT subscription FROM subscriptions) THEN 'unknown_plan'
  END AS reason,
  raw_line
FROM ($parsed_lines)
WHERE reason IS NOT NULL
