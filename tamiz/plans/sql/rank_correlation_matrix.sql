-- uses: cohort_numbers, build_feature_table
WITH numbers AS (
    SELECT paciente_id, variable, x FROM cohort_numbers
    UNION ALL SELECT paciente_id, 'n_mutaciones', n_mutaciones FROM build_feature_table
    UNION ALL SELECT paciente_id, 'n_comorbilidades', n_comorbilidades FROM build_feature_table
), ranked AS (
    SELECT paciente_id, variable, rank() OVER rising + count(*) OVER rising AS r
    FROM numbers
    WINDOW rising AS (PARTITION BY variable ORDER BY x)
)
SELECT
    a.variable AS variable_a, b.variable AS variable_b,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS rho
FROM ranked a JOIN ranked b ON a.paciente_id = b.paciente_id AND a.variable < b.variable
GROUP BY a.variable, b.variable
