SELECT * FROM (SELECT DISTINCT * FROM sociodemograficos) QUALIFY count(*) OVER (PARTITION BY paciente_id) = 1
