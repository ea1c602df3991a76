SELECT station_id, unit_id, reading_ts, review_id,
  replace(lower(trim(verdict)), ' ', '_') AS verdict, n_reviews
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, unit_id, reading_ts ORDER BY reviewed_at DESC, review_id DESC) AS _rn,
    count(*) OVER (PARTITION BY station_id, unit_id, reading_ts) AS n_reviews
  FROM reviews
) WHERE _rn = 1
