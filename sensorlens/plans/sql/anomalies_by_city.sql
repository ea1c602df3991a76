SELECT lower(trim(regexp_replace(st.city, '\s+', ' ', 'g'))) AS city_key, count(DISTINCT s.station_id) AS n_stations,
  count(*) AS n_rows, count(*) FILTER (WHERE s.is_anomaly = 1) AS n_anomalies,
  100.0 * count(*) FILTER (WHERE s.is_anomaly = 1) / count(*) AS rate_pct
FROM scored s LEFT JOIN stations st ON st.station_id = s.station_id
GROUP BY lower(trim(regexp_replace(st.city, '\s+', ' ', 'g')))
