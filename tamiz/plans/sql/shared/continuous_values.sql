-- uses: build_feature_table
SELECT paciente_id, cancer, feature, x
FROM build_feature_table
UNPIVOT (x FOR feature IN (
    edad, glucosa, colesterol, trigliceridos, hemoglobina, leucocitos, plaquetas, creatinina, num_hijos,
    distancia_hospital_km, n_mutaciones, n_comorbilidades))
