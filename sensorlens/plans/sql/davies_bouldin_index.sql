, zw AS (
  SELECT s.source_file, s.line_no, s.is_anomaly, zl.position, zl.z
  FROM scored s JOIN zlong zl USING (source_file, line_no)
),
cent AS (SELECT is_anomaly, position, avg(z) AS c FROM zw GROUP BY is_anomaly, position),
spread AS (
  SELECT is_anomaly, avg(d) AS s FROM (
    SELECT zw.source_file, zw.line_no, zw.is_anomaly, sqrt(sum((zw.z - cent.c) * (zw.z - cent.c))) AS d
    FROM zw JOIN cent USING (is_anomaly, position) GROUP BY zw.source_file, zw.line_no, zw.is_anomaly
  ) GROUP BY is_anomaly
),
sep AS (
  SELECT a.is_anomaly AS i, b.is_anomaly AS j, sqrt(sum((a.c - b.c) * (a.c - b.c))) AS dist
  FROM cent a JOIN cent b ON a.position = b.position AND a.is_anomaly <> b.is_anomaly GROUP BY a.is_anomaly, b.is_anomaly
),
ratio AS (
  SELECT sep.i, max(CASE WHEN sep.dist = 0 THEN 0 ELSE (si.s + sj.s) / sep.dist END) AS r
  FROM sep JOIN spread si ON si.is_anomaly = sep.i JOIN spread sj ON sj.is_anomaly = sep.j GROUP BY sep.i
)
SELECT (SELECT count(*) FROM scored WHERE is_anomaly = 0) AS n_normal,
  (SELECT count(*) FROM scored WHERE is_anomaly = 1) AS n_anomalous,
  (SELECT CASE WHEN count(*) >= 2 THEN avg(r) END FROM ratio) AS davies_bouldin
