SELECT station_id, station_code,
  lower(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS city_key,
  lower(trim(site_type)) AS site_type_key,
  (removed_on IS NULL OR removed_on > DATE '2005-03-31') AS in_service
FROM stations
