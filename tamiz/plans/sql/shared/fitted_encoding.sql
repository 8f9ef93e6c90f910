-- uses: scaler_parameters, train_indicators
SELECT
    map(list(feature), list(center)) AS center, map(list(feature), list(spread)) AS spread,
    (SELECT coalesce(list(indicator ORDER BY slot), []) FROM train_indicators) AS indicator_names
FROM scaler_parameters
