-- uses: test_scores, build_cohort
WITH rated AS (
    SELECT
        run_id, modelo, label, score,
        20 * mut_brca1 + 18 * mut_tp53 + 15 * fumador + 14 * mut_kras + 12 * (glucosa > 130)::INT + 11 * obesidad
            + 10 * mut_egfr + 9 * (hemoglobina < 11)::INT + 8 * mut_pik3ca + 7 * (leucocitos > 10)::INT + 6 * mut_braf
            + 5 * hipertension + 4 * (edad > 55)::INT
            - 6 * (actividad_fisica = 'Moderada')::INT - 12 * (actividad_fisica = 'Alta')::INT AS risk
    FROM test_scores JOIN build_cohort USING (paciente_id)
), ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS a,
        (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS b
    FROM rated
    WINDOW
        by_score AS (PARTITION BY run_id, modelo ORDER BY score),
        by_risk AS (PARTITION BY run_id, modelo ORDER BY risk)
)
SELECT
    run_id, modelo, count(*) AS n,
    (sum(label * a) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS model_auc,
    (sum(label * b) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS formula_auc,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM ranked
GROUP BY run_id, modelo
