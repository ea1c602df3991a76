SELECT station_id, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY station_id
