WITH patients AS (
    SELECT run_id, count(DISTINCT modelo) AS scored_by, count(DISTINCT [label]) AS labels
    FROM predicciones
    WHERE split = 'test'
    GROUP BY run_id, paciente_id
)
SELECT
    run_id, models, count(*) AS patients, count(*) FILTER (scored_by < models) AS incomplete,
    count(*) FILTER (labels > 1) AS conflicting, incomplete + conflicting = 0 AS aligned
FROM patients
JOIN (SELECT run_id, count(DISTINCT modelo) AS models FROM predicciones WHERE split = 'test' GROUP BY ALL)
    USING (run_id)
GROUP BY run_id, models
