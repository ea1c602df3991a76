, cs AS (SELECT [0.01, 0.02, 0.03, 0.05, 0.10] AS c),
qs AS (SELECT quantile_cont(raw_score, [0.99, 0.98, 0.97, 0.95, 0.90]) AS q FROM raws),
th AS (SELECT unnest(cs.c) AS contamination, unnest(qs.q) AS threshold FROM cs, qs)
SELECT th.contamination, th.threshold,
  (SELECT count(*) FROM raws WHERE raw_score > th.threshold) AS n_flagged,
  100.0 * (SELECT count(*) FROM raws WHERE raw_score > th.threshold) / (SELECT count(*) FROM raws) AS flagged_pct
FROM th
