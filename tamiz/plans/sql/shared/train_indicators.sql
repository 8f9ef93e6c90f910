-- uses: stratified_split, cohort_levels
SELECT
    *, variable || '_' || level AS indicator,
    (row_number() OVER (ORDER BY list_position(['zona', 'estado_civil', 'tipo_seguro'], variable), level) - 1)::INT
        AS slot
FROM (
    SELECT variable, level
    FROM cohort_levels JOIN stratified_split USING (paciente_id)
    WHERE split = 'train' AND variable IN ('zona', 'estado_civil', 'tipo_seguro')
    GROUP BY variable, level
    QUALIFY row_number() OVER (PARTITION BY variable ORDER BY level) > 1
)
