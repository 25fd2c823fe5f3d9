WITH checked AS (
  SELECT line_id, journal_date, raw_line,
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS j
  FROM register_lines WHERE NOT regexp_full_match(raw_line, '\s*')
)
SELECT line_id, journal_date, raw_line, j,
  CASE WHEN json_type(j, '/id') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(j ->> 'id' AS BIGINT) END AS id,
  CASE WHEN json_type(j, '/active') = 'BOOLEAN' THEN (j ->> 'active') = 'true' END AS active,
  j ->> 'subscription' AS subscription,
  j ->> 'customer_first_name' AS customer_first_name,
  j ->> 'customer_last_name' AS customer_last_name,
  CASE WHEN json_type(j, '/cost') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(j ->> 'cost' AS BIGINT) END AS cost,
  CASE WHEN regexp_full_match(j ->> 'start_date', '\d{4}-\d\d-\d\d')
    THEN try_cast(j ->> 'start_date' AS DATE) END AS start_date,
  CASE WHEN regexp_full_match(j ->> 'end_date', '\d{4}-\d\d-\d\d')
    THEN try_cast(j ->> 'end_date' AS DATE) END AS end_date
FROM checked
