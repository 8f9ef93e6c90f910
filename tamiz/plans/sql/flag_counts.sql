SELECT
    paciente_id,
    len([f FOR f IN [mut_brca1, mut_tp53, mut_egfr, mut_kras, mut_pik3ca, mut_alk, mut_braf] IF f = 1])::INT
        AS n_mutaciones,
    len([f FOR f IN [diabetes, hipertension, obesidad, enfermedad_cardiaca, asma, epoc] IF f = 1])::INT
        AS n_comorbilidades
FROM (SELECT DISTINCT * FROM geneticos) JOIN (SELECT DISTINCT * FROM clinicos) USING (paciente_id)
