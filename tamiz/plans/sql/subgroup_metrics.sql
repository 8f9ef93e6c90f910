-- uses: test_scores, single_social
WITH grouped AS (
    SELECT run_id, modelo, variable, coalesce(cell, '(unknown)') AS level, label, score, prediction
    FROM (SELECT * FROM test_scores LEFT JOIN single_social USING (paciente_id))
    UNPIVOT INCLUDE NULLS (cell FOR variable IN (zona, nivel_educativo, nivel_ingresos, estado_civil))
)
SELECT
    run_id, modelo, variable, level, count(*) AS n, sum(label)::BIGINT AS positives,
    sum(label * prediction) / greatest(sum(prediction), 1) AS precision,
    sum(label * prediction) / greatest(positives, 1) AS recall,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc_roc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM grouped
    WINDOW rising AS (PARTITION BY run_id, modelo, variable, level ORDER BY score)
)
GROUP BY run_id, modelo, variable, level
