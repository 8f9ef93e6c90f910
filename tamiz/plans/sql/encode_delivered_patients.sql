-- uses: delivered_features, fitted_encoding
SELECT
    paciente_id,
    (edad - center['edad']) / spread['edad'] AS edad,
    (glucosa - center['glucosa']) / spread['glucosa'] AS glucosa,
    (colesterol - center['colesterol']) / spread['colesterol'] AS colesterol,
    (trigliceridos - center['trigliceridos']) / spread['trigliceridos'] AS trigliceridos,
    (hemoglobina - center['hemoglobina']) / spread['hemoglobina'] AS hemoglobina,
    (leucocitos - center['leucocitos']) / spread['leucocitos'] AS leucocitos,
    (plaquetas - center['plaquetas']) / spread['plaquetas'] AS plaquetas,
    (creatinina - center['creatinina']) / spread['creatinina'] AS creatinina,
    (num_hijos - center['num_hijos']) / spread['num_hijos'] AS num_hijos,
    (distancia_hospital_km - center['distancia_hospital_km']) / spread['distancia_hospital_km']
        AS distancia_hospital_km,
    (n_mutaciones - center['n_mutaciones']) / spread['n_mutaciones'] AS n_mutaciones,
    (n_comorbilidades - center['n_comorbilidades']) / spread['n_comorbilidades'] AS n_comorbilidades,
    diabetes, hipertension, obesidad, enfermedad_cardiaca, asma, epoc, fumador,
    mut_brca1, mut_tp53, mut_egfr, mut_kras, mut_pik3ca, mut_alk, mut_braf,
    list_position(['Baja', 'Moderada', 'Alta'], actividad_fisica) - 1 AS actividad_fisica,
    list_position(['Sin estudios', 'Primaria', 'Secundaria', 'Universitario'], nivel_educativo) - 1 AS nivel_educativo,
    list_position(['Muy bajo', 'Bajo', 'Medio', 'Alto'], nivel_ingresos) - 1 AS nivel_ingresos,
    [(name IN ('zona_' || zona, 'estado_civil_' || estado_civil, 'tipo_seguro_' || tipo_seguro))::INT
        FOR name IN indicator_names] AS indicators
FROM delivered_features JOIN fitted_encoding ON true
