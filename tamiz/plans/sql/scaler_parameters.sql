-- uses: stratified_split, continuous_values
SELECT
    feature, avg(x) FILTER (split = 'train') AS center,
    if(count(DISTINCT x) FILTER (split = 'train') > 1, stddev_pop(x) FILTER (split = 'train'), 1) AS spread,
    (avg(x) FILTER (split = 'val') - center) / spread AS val_mean,
    (avg(x) FILTER (split = 'test') - center) / spread AS test_mean
FROM continuous_values JOIN stratified_split USING (paciente_id)
GROUP BY feature
