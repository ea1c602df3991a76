SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM scored GROUP BY label ORDER BY n DESC, label
