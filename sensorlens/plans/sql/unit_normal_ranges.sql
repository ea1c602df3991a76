, cell AS (
  SELECT unit_id, v.variable, month, hour, v.value FROM clean, LATERAL (VALUES ('co', co), ('c6h6', c6h6), ('nox', nox), ('no2', no2), ('t', t), ('rh', rh), ('ah', ah)) v(variable, value) WHERE v.value IS NOT NULL
),
near AS (
  SELECT unit_id, variable, CAST((month + 11 + m.d) % 12 + 1 AS INT) AS month, CAST((hour + 24 + h.d) % 24 AS INT) AS hour, value
  FROM cell, (VALUES (-1), (0), (1)) m(d), (VALUES (-1), (0), (1)) h(d)
),
middle AS (SELECT unit_id, variable, month, hour, count(*) AS n_values, median(value) AS expected FROM near GROUP BY ALL),
spread AS (
  SELECT unit_id, variable, month, hour, n_values, expected, 3 * 1.4826 * median(abs(value - expected)) AS reach
  FROM near JOIN middle USING (unit_id, variable, month, hour) GROUP BY ALL
)
SELECT unit_id, variable, month, hour, n_values, expected, expected - reach AS low, expected + reach AS high,
  count(*) AS n_own, count(*) FILTER (value < expected - reach OR value > expected + reach) AS n_outside
FROM cell JOIN spread USING (unit_id, variable, month, hour) GROUP BY ALL
