WITH members AS (
  SELECT journal_date, m.key AS field_name, m.type
  FROM (SELECT line_id, journal_date, j FROM ($parsed_lines) WHERE j IS NOT NULL), json_each(j) m
  QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
)
SELECT field_name,
  CASE type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
    WHEN 'DOUBLE' THEN 'fraction' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
  count(*) AS line_count, min(journal_date) AS first_day, max(journal_date) AS last_day,
  field_name IN ('id', 'active', 'subscription', 'customer_first_name', 'customer_last_name',
    'cost', 'start_date', 'end_date') AS in_schema
FROM members GROUP BY ALL
