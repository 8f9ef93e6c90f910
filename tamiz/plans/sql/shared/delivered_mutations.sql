-- uses: last_records
SELECT
    paciente_id, c[2]::INT AS mut_brca1, c[3]::INT AS mut_tp53, c[4]::INT AS mut_egfr, c[5]::INT AS mut_kras,
    c[6]::INT AS mut_pik3ca, c[7]::INT AS mut_alk, c[8]::INT AS mut_braf
FROM last_records
WHERE coleccion = 'geneticos'
