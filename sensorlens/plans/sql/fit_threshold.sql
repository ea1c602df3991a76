SELECT 0.03 AS contamination, count(*) AS n_rows, quantile_cont(raw_score, 0.97) AS threshold,
  (SELECT count(*) FROM raws r2 WHERE r2.raw_score > (SELECT quantile_cont(raw_score, 0.97) FROM raws)) AS n_flagged
FROM raws
