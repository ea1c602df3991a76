SELECT CAST(k AS INT) AS component, explained_variance[k] AS ratio, list_sum(explained_variance[1:k]) AS cumulative
FROM model_params, range(1, len(explained_variance) + 1) r(k)
