-- uses: build_cohort, cohort_from_files
WITH refreshed AS (
    SELECT *
    FROM (FROM delivered_labs UNION ALL FROM valid_labs ANTI JOIN delivered_labs USING (paciente_id))
    JOIN (FROM delivered_diagnoses UNION ALL FROM valid_diagnoses ANTI JOIN delivered_diagnoses USING (paciente_id))
        USING (paciente_id)
    JOIN (FROM delivered_mutations UNION ALL FROM valid_mutations ANTI JOIN delivered_mutations USING (paciente_id))
        USING (paciente_id)
    JOIN (FROM delivered_costs UNION ALL FROM valid_costs ANTI JOIN delivered_costs USING (paciente_id))
        USING (paciente_id)
    JOIN (FROM delivered_habits UNION ALL FROM valid_habits ANTI JOIN delivered_habits USING (paciente_id))
        USING (paciente_id)
    JOIN (FROM delivered_social UNION ALL FROM valid_social ANTI JOIN delivered_social USING (paciente_id))
        USING (paciente_id)
)
SELECT *, CASE WHEN paciente_id IN (SELECT paciente_id FROM build_cohort) THEN 'changed' ELSE 'added' END AS change
FROM (FROM refreshed EXCEPT FROM build_cohort)
