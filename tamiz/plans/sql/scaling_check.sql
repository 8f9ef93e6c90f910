-- uses: scaler_parameters
SELECT count(*) AS cells, avg(z) AS mean, stddev_pop(z) AS std, cells = 0 OR abs(mean) < 0.001 AS centred
FROM (
    SELECT (x - center) / spread AS z
    FROM continuous_values JOIN stratified_split USING (paciente_id) JOIN scaler_parameters USING (feature)
    WHERE split = 'train'
)
