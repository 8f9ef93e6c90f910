-- uses: valid_labs, valid_diagnoses, valid_mutations, valid_costs, valid_habits, valid_social
SELECT *
FROM valid_labs
JOIN valid_diagnoses USING (paciente_id)
JOIN valid_mutations USING (paciente_id)
JOIN valid_costs USING (paciente_id)
JOIN valid_habits USING (paciente_id)
JOIN valid_social USING (paciente_id)
