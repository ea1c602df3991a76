, cur_rev AS (
  SELECT station_id, unit_id, reading_ts, replace(lower(trim(verdict)), ' ', '_') AS verdict
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, unit_id, reading_ts ORDER BY reviewed_at DESC, review_id DESC) AS _rn
        FROM reviews) WHERE _rn = 1
),
m AS (
  SELECT s.is_anomaly = 1 AS pred, r.verdict IN ('sensor_fault', 'pollution_event') AS truth
  FROM scored s JOIN cur_rev r ON r.station_id = s.station_id AND r.unit_id = s.unit_id AND r.reading_ts = s.ts
  WHERE r.verdict IN ('sensor_fault', 'pollution_event', 'normal')
),
c AS (
  SELECT count(*) FILTER (WHERE pred AND truth) AS tp, count(*) FILTER (WHERE pred AND NOT truth) AS fp,
    count(*) FILTER (WHERE NOT pred AND truth) AS fn, count(*) FILTER (WHERE NOT pred AND NOT truth) AS tn FROM m
),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
