-- uses: raw_rows
WITH joined AS (
    SELECT * REPLACE (nullif(abs(distancia_hospital_km)::VARCHAR, 'nan') AS distancia_hospital_km)
    FROM (SELECT paciente_id, nullif(abs(COLUMNS(* EXCLUDE (paciente_id)))::VARCHAR, 'nan') FROM bioquimicos)
    JOIN clinicos USING (paciente_id)
    JOIN geneticos USING (paciente_id)
    JOIN economicos USING (paciente_id)
    JOIN generales USING (paciente_id)
    JOIN sociodemograficos USING (paciente_id)
), figures AS (
    SELECT
        (SELECT count(DISTINCT cells[1]) FROM raw_rows) AS expected_patients,
        (SELECT count(*) FROM joined) AS joined_rows,
        (SELECT count(DISTINCT paciente_id) FROM joined) AS joined_patients,
        (SELECT list_sum([*COLUMNS(*)])::BIGINT FROM (SELECT count(*) - count(COLUMNS(*)) FROM joined)) AS null_cells
)
SELECT
    *,
    joined_rows = expected_patients AS count_ok,
    joined_rows = joined_patients AS key_ok,
    null_cells = 0 AS nulls_ok,
    count_ok AND key_ok AND nulls_ok AS passed
FROM figures
