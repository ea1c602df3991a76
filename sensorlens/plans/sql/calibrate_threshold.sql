, cur_rev AS (
  SELECT station_id, unit_id, reading_ts, replace(lower(trim(verdict)), ' ', '_') AS verdict
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, unit_id, reading_ts ORDER BY reviewed_at DESC, review_id DESC) AS _rn
        FROM reviews) WHERE _rn = 1
),
judged AS (
  SELECT s.anomaly_score AS score, r.verdict <> 'normal' AS truth
  FROM scored s JOIN cur_rev r ON r.station_id = s.station_id AND r.unit_id = s.unit_id AND r.reading_ts = s.ts
  WHERE r.verdict IN ('sensor_fault', 'pollution_event', 'normal')
),
totals AS (SELECT count(*) FILTER (WHERE truth) AS p, count(*) FILTER (WHERE NOT truth) AS n FROM judged),
area AS (
  SELECT avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM judged a JOIN judged b ON a.truth AND NOT b.truth
),
best AS (
  SELECT c.score AS cut, count(*) FILTER (WHERE j.truth) AS tp, count(*) FILTER (WHERE NOT j.truth) AS fp
  FROM (SELECT DISTINCT score FROM judged) c JOIN judged j ON j.score >= c.score
  WHERE (SELECT p FROM totals) > 0
  GROUP BY c.score ORDER BY 2 * tp / (tp + fp + (SELECT p FROM totals)) DESC, cut DESC LIMIT 1
)
SELECT p AS n_positive, n AS n_negative, roc_auc, cut AS best_cut, tp / (tp + fp) AS precision, tp / p AS recall,
  2 * tp / (tp + fp + p) AS f1,
  CASE WHEN cut IS NOT NULL THEN (SELECT avg(CASE WHEN anomaly_score >= cut THEN 1.0 ELSE 0.0 END) FROM scored) END AS flagged_share
FROM totals CROSS JOIN area LEFT JOIN best ON true
