-- uses: single_social
SELECT *
FROM single_social
WHERE COLUMNS(*) IS NOT NULL
    AND isfinite(distancia_hospital_km)
    AND nivel_educativo IN ('Sin estudios', 'Primaria', 'Secundaria', 'Universitario')
    AND nivel_ingresos IN ('Muy bajo', 'Bajo', 'Medio', 'Alto')
