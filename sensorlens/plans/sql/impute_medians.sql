SELECT source_file, line_no,
  coalesce(co, (SELECT median FROM model_features WHERE feature = 'co')) AS co,
  coalesce(c6h6, (SELECT median FROM model_features WHERE feature = 'c6h6')) AS c6h6,
  coalesce(nox, (SELECT median FROM model_features WHERE feature = 'nox')) AS nox,
  coalesce(no2, (SELECT median FROM model_features WHERE feature = 'no2')) AS no2,
  coalesce(t, (SELECT median FROM model_features WHERE feature = 't')) AS t,
  coalesce(rh, (SELECT median FROM model_features WHERE feature = 'rh')) AS rh,
  coalesce(ah, (SELECT median FROM model_features WHERE feature = 'ah')) AS ah
FROM clean
