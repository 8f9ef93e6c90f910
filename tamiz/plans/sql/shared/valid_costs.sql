SELECT * REPLACE (
    try_cast(replace(coste_total, ',', '.') AS DOUBLE) AS coste_total,
    try_cast(replace(coste_farmaco, ',', '.') AS DOUBLE) AS coste_farmaco)
FROM (SELECT * FROM (SELECT DISTINCT * FROM economicos) QUALIFY count(*) OVER (PARTITION BY paciente_id) = 1)
WHERE COLUMNS(*) IS NOT NULL
    AND regexp_full_match(coste_total, ' *-?[0-9]+([,.][0-9]+)? *')
    AND regexp_full_match(coste_farmaco, ' *-?[0-9]+([,.][0-9]+)? *')
