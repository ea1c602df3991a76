, v AS (
  SELECT label, co AS x, row_number() OVER (PARTITION BY label ORDER BY co) AS i, count(*) OVER (PARTITION BY label) AS n
  FROM scored WHERE co IS NOT NULL
),
pos AS (
  SELECT label, n, p, least(greatest(n * p + 0.5, 1.0), n) AS h FROM (SELECT DISTINCT label, n FROM v) CROSS JOIN (SELECT unnest([0.25, 0.5, 0.75]) AS p)
),
q AS (
  SELECT pos.label, pos.n, pos.p,
    max(v.x) FILTER (WHERE v.i = floor(pos.h)) + (pos.h - floor(pos.h)) *
      (max(v.x) FILTER (WHERE v.i = least(floor(pos.h) + 1, pos.n)) - max(v.x) FILTER (WHERE v.i = floor(pos.h))) AS value
  FROM pos JOIN v ON v.label = pos.label AND v.i IN (floor(pos.h), least(floor(pos.h) + 1, pos.n))
  GROUP BY pos.label, pos.n, pos.p, pos.h
),
box AS (
  SELECT label, n, max(value) FILTER (WHERE p = 0.25) AS q1, max(value) FILTER (WHERE p = 0.5) AS median,
    max(value) FILTER (WHERE p = 0.75) AS q3
  FROM q GROUP BY label, n
)
SELECT b.label, b.n, b.q1, b.median, b.q3,
  min(v.x) FILTER (WHERE v.x >= b.q1 - 1.5 * (b.q3 - b.q1)) AS lower_whisker,
  max(v.x) FILTER (WHERE v.x <= b.q3 + 1.5 * (b.q3 - b.q1)) AS upper_whisker,
  count(*) FILTER (WHERE v.x < b.q1 - 1.5 * (b.q3 - b.q1) OR v.x > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
FROM box b JOIN v USING (label)
GROUP BY b.label, b.n, b.q1, b.median, b.q3
