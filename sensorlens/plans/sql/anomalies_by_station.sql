SELECT s.station_id, st.station_code, lower(trim(regexp_replace(st.city, '\s+', ' ', 'g'))) AS city_key,
  count(*) AS n_rows, count(*) FILTER (WHERE s.is_anomaly = 1) AS n_anomalies,
  round_even(100.0 * count(*) FILTER (WHERE s.is_anomaly = 1) / count(*), 2) AS rate_pct
FROM scored s LEFT JOIN stations st ON st.station_id = s.station_id
GROUP BY s.station_id, st.station_code, st.city
