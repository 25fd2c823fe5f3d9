WITH sound AS (
  SELECT edition_date FROM subscription_editions GROUP BY edition_date
  HAVING count(DISTINCT subscription) = count(*) AND count(number_of_channels) = count(*)
),
submissions AS (
  SELECT DISTINCT edition_date,
    (SELECT max(s.edition_date) FROM sound s WHERE s.edition_date <= e.edition_date) AS stored
  FROM subscription_editions e
),
entries AS (
  SELECT row_id, entry
  FROM (
    SELECT row_id, unnest(extras) AS entry, generate_subscripts(extras, 1) AS place
    FROM subscription_editions
  )
  WHERE entry.extra IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id, entry.extra ORDER BY place DESC) = 1
),
maps AS (
  SELECT row_id, to_json(map_from_entries(list_sort(list(entry))))::VARCHAR AS body
  FROM entries GROUP BY row_id
)
SELECT s.edition_date, subscription, s.edition_date IS NOT DISTINCT FROM stored AS accepted,
  number_of_channels, CASE WHEN extras IS NOT NULL THEN coalesce(body, '{}') END AS extras_json
FROM submissions s
LEFT JOIN subscription_editions e ON e.edition_date = stored
LEFT JOIN maps USING (row_id)
