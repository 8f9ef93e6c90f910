SELECT DISTINCT run_id, modelo, split, paciente_id, label, score, (score >= 0.5)::INT AS prediction
FROM predicciones
WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
