-- uses: build_cohort
SELECT
    * EXCLUDE (alcohol, coste_total, coste_farmaco, num_ingresos, dias_hospital, vive),
    mut_brca1 + mut_tp53 + mut_egfr + mut_kras + mut_pik3ca + mut_alk + mut_braf AS n_mutaciones,
    diabetes + hipertension + obesidad + enfermedad_cardiaca + asma + epoc AS n_comorbilidades
FROM build_cohort
