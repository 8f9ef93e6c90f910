-- uses: test_scores
WITH paired AS (
    SELECT run_id, a.modelo AS modelo_a, b.modelo AS modelo_b, paciente_id, label, a.score AS a, b.score AS b
    FROM test_scores a JOIN test_scores b USING (run_id, paciente_id, label)
    WHERE a.modelo < b.modelo
), placed AS (
    SELECT
        own.run_id, own.modelo_a, own.modelo_b, own.label,
        avg((1 + sign(own.a - rival.a) * (own.label - rival.label)) / 2) AS a,
        avg((1 + sign(own.b - rival.b) * (own.label - rival.label)) / 2) AS b
    FROM paired own LEFT JOIN paired rival
        ON own.run_id = rival.run_id AND own.modelo_a = rival.modelo_a AND own.modelo_b = rival.modelo_b
        AND own.label = 1 - rival.label
    GROUP BY own.run_id, own.modelo_a, own.modelo_b, own.paciente_id, own.label
), areas AS (
    SELECT
        run_id, modelo_a, modelo_b, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
        avg(a) FILTER (label = 1) AS auc_a, avg(b) FILTER (label = 1) AS auc_b,
        sqrt(
            var_samp(a - b) FILTER (label = 1) / positives + var_samp(a - b) FILTER (label = 0) / negatives
        ) AS std_error
    FROM placed
    GROUP BY run_id, modelo_a, modelo_b
)
SELECT *, auc_a - auc_b - 1.96 * std_error AS ci_low, auc_a - auc_b + 1.96 * std_error AS ci_high FROM areas
