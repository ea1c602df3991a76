, v AS (
  SELECT source_file, line_no, label, co AS x, row_number() OVER (PARTITION BY label ORDER BY co) AS i,
    count(*) OVER (PARTITION BY label) AS n
  FROM scored WHERE co IS NOT NULL
),
pos AS (
  SELECT label, n, p, least(greatest(n * p + 0.5, 1.0), n) AS h FROM (SELECT DISTINCT label, n FROM v) CROSS JOIN (SELECT unnest([0.25, 0.75]) AS p)
),
q AS (
  SELECT pos.label, pos.p,
    max(v.x) FILTER (WHERE v.i = floor(pos.h)) + (pos.h - floor(pos.h)) *
      (max(v.x) FILTER (WHERE v.i = least(floor(pos.h) + 1, pos.n)) - max(v.x) FILTER (WHERE v.i = floor(pos.h))) AS value
  FROM pos JOIN v ON v.label = pos.label AND v.i IN (floor(pos.h), least(floor(pos.h) + 1, pos.n))
  GROUP BY pos.label, pos.n, pos.p, pos.h
),
fences AS (
  SELECT label, max(value) FILTER (WHERE p = 0.25) AS q1, max(value) FILTER (WHERE p = 0.75) AS q3 FROM q GROUP BY label
)
SELECT v.source_file, v.line_no, v.label, v.x AS co,
  CASE WHEN v.x < f.q1 - 1.5 * (f.q3 - f.q1) THEN 'low' ELSE 'high' END AS side
FROM v JOIN fences f USING (label)
WHERE v.x < f.q1 - 1.5 * (f.q3 - f.q1) OR v.x > f.q3 + 1.5 * (f.q3 - f.q1)
