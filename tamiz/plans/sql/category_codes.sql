-- uses: coded_levels
SELECT *
FROM coded_levels
PIVOT (min(code) FOR variable IN (actividad_fisica, nivel_educativo, nivel_ingresos, zona, estado_civil, tipo_seguro))
