-- Stored-model scoring of the clean readings: impute, standardise, walk every tree, label, project.
zlong AS (
  SELECT c.source_file, c.line_no, f.position,
    (coalesce(CASE f.feature WHEN 'co' THEN c.co WHEN 'c6h6' THEN c.c6h6 WHEN 'nox' THEN c.nox WHEN 'no2' THEN c.no2
                             WHEN 't' THEN c.t WHEN 'rh' THEN c.rh WHEN 'ah' THEN c.ah END, f.median) - f.mean) / f.scale AS z,
    f.pca_mean, f.loadings
  FROM clean c CROSS JOIN model_features f
),
walk(source_file, line_no, tree_id, node_id, depth) AS (
  SELECT c.source_file, c.line_no, tr.tree_id, 0, 0
  FROM clean c CROSS JOIN (SELECT DISTINCT tree_id FROM model_nodes) tr
  UNION ALL
  SELECT w.source_file, w.line_no, w.tree_id,
    CASE WHEN zl.z <= n.cut THEN 2 * w.node_id + 1 ELSE 2 * w.node_id + 2 END, w.depth + 1
  FROM walk w
  JOIN model_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL
  JOIN zlong zl ON zl.source_file = w.source_file AND zl.line_no = w.line_no AND zl.position = n.feature
),
paths AS (
  SELECT w.source_file, w.line_no,
    avg(w.depth + CASE WHEN n.size <= 1 THEN 0.0 WHEN n.size = 2 THEN 1.0
                       ELSE 2.0 * (ln(n.size - 1.0) + 0.5772156649) - 2.0 * (n.size - 1.0) / n.size END) AS mean_path
  FROM walk w JOIN model_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL
  GROUP BY w.source_file, w.line_no
),
raws AS (
  SELECT p.source_file, p.line_no, p.mean_path,
    round_even(pow(2.0, -p.mean_path / (SELECT CASE WHEN psi <= 1 THEN 0.0 WHEN psi = 2 THEN 1.0
        ELSE 2.0 * (ln(psi - 1.0) + 0.5772156649) - 2.0 * (psi - 1.0) / psi END FROM model_params)), 12) AS raw_score
  FROM paths p
),
proj AS (
  SELECT source_file, line_no,
    sum((z - pca_mean) * loadings[1]) AS pca_1, sum((z - pca_mean) * loadings[2]) AS pca_2
  FROM zlong GROUP BY source_file, line_no
),
scored AS (
  SELECT c.*,
    CAST(CASE WHEN r.raw_score - (SELECT threshold FROM model_params) > 0 THEN 1 ELSE 0 END AS INT) AS is_anomaly,
    CASE WHEN r.raw_score - (SELECT threshold FROM model_params) > 0 THEN 'anomalous' ELSE 'normal' END AS label,
    r.raw_score - (SELECT threshold FROM model_params) AS anomaly_score,
    p.pca_1, p.pca_2
  FROM clean c JOIN raws r USING (source_file, line_no) JOIN proj p USING (source_file, line_no)
)
