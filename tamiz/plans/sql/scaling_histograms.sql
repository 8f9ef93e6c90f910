-- uses: scaler_parameters
WITH train AS (
    SELECT feature, x FROM continuous_values JOIN stratified_split USING (paciente_id) WHERE split = 'train'
), ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM train
    GROUP BY feature
), counts AS (
    SELECT feature, least(floor((x - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM train JOIN ranges USING (feature)
    GROUP BY ALL
)
SELECT
    feature, bin, coalesce(n, 0) AS n, lo + (bin + 0.5) * (hi - lo) / 50 AS mid, (mid - center) / spread AS scaled_mid
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
JOIN scaler_parameters USING (feature)
LEFT JOIN counts USING (feature, bin)
