SELECT
    paciente_id,
    CASE WHEN total_ok THEN replace(coste_total, ',', '.')::DOUBLE END AS coste_total,
    CASE WHEN drugs_ok THEN replace(coste_farmaco, ',', '.')::DOUBLE END AS coste_farmaco,
    total_ok IS FALSE OR drugs_ok IS FALSE AS bad_text
FROM (
    SELECT
        *,
        regexp_full_match(coste_total, ' *-?[0-9]+([,.][0-9]+)? *') AS total_ok,
        regexp_full_match(coste_farmaco, ' *-?[0-9]+([,.][0-9]+)? *') AS drugs_ok
    FROM economicos
)
