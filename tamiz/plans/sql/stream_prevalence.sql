-- uses: single_social
SELECT zona, count(*) AS n, sum(positive)::BIGINT AS positives, avg(positive) AS prevalence
FROM (SELECT paciente_id, max(cancer) AS positive FROM clinicos WHERE cancer IN (0, 1) GROUP BY ALL)
JOIN single_social USING (paciente_id)
WHERE zona IS NOT NULL
GROUP BY zona
