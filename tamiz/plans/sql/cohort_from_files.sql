-- uses: delivered_labs, delivered_diagnoses, delivered_mutations, delivered_costs, delivered_habits, delivered_social
SELECT *
FROM delivered_labs
JOIN delivered_diagnoses USING (paciente_id)
JOIN delivered_mutations USING (paciente_id)
JOIN delivered_costs USING (paciente_id)
JOIN delivered_habits USING (paciente_id)
JOIN delivered_social USING (paciente_id)
