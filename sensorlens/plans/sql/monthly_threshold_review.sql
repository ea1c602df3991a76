SELECT CAST(year(c.ts) AS INT) AS year, c.month, count(*) AS n_rows, quantile_cont(r.raw_score, 0.97) AS q97,
  count(*) FILTER (WHERE r.raw_score > (SELECT threshold FROM model_params)) AS n_flagged,
  100.0 * count(*) FILTER (WHERE r.raw_score > (SELECT threshold FROM model_params)) / count(*) AS flagged_pct
FROM clean c JOIN raws r USING (source_file, line_no)
GROUP BY year(c.ts), c.month
