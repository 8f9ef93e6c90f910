-- uses: cohort_levels
SELECT paciente_id, variable, (dense_rank() OVER (PARTITION BY variable ORDER BY first_seen) - 1)::INT AS code
FROM (SELECT *, min(paciente_id) OVER (PARTITION BY variable, level) AS first_seen FROM cohort_levels)
