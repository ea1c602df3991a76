SELECT 'parameter' AS kind, 1 AS number, 'n_estimators' AS name, CAST(n_estimators AS VARCHAR) AS value FROM model_params
UNION ALL SELECT 'parameter', 2, 'contamination', CAST(contamination AS VARCHAR) FROM model_params
UNION ALL SELECT 'parameter', 3, 'max_samples', CAST(max_samples AS VARCHAR) FROM model_params
UNION ALL SELECT 'parameter', 4, 'random_state', CAST(random_state AS VARCHAR) FROM model_params
UNION ALL SELECT 'feature', position + 1, feature, NULL FROM model_features
