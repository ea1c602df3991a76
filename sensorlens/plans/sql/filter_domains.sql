SELECT CAST(min(ts) AS DATE) AS first_date, CAST(max(ts) AS DATE) AS last_date,
  list_sort(list_distinct(list(month))) AS months,
  round_even(min(anomaly_score), 3) AS min_score, round_even(max(anomaly_score), 3) AS max_score
FROM scored
