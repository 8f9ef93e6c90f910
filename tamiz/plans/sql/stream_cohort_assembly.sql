-- uses: delivered_records
WITH patients AS (
    SELECT paciente_id, list(coleccion) AS present, min(arrived) AS first_at, max(arrived) AS last_at
    FROM (SELECT c[1] AS paciente_id, coleccion, min(exported_at) AS arrived
        FROM delivered_records WHERE status = 'good' GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    paciente_id,
    len(present)::INT AS collections,
    coalesce(array_to_string([
        name FOR name IN ['bioquimicos', 'clinicos', 'economicos', 'generales', 'geneticos', 'sociodemograficos']
        IF NOT list_contains(present, name)], ','), '') AS missing,
    first_at,
    CASE WHEN len(present) = 6 THEN last_at END AS complete_at
FROM patients
