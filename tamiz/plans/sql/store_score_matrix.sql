-- uses: apply_threshold
SELECT
    run_id, split, paciente_id, CASE WHEN count(DISTINCT label) = 1 THEN min(label) END AS label,
    min(score) FILTER (modelo = 'logistic') AS logistic,
    min(score) FILTER (modelo = 'forest') AS forest,
    min(score) FILTER (modelo = 'boost_stopped') AS boost_stopped,
    min(score) FILTER (modelo = 'boost_sampled') AS boost_sampled,
    min(score) FILTER (modelo = 'network') AS network
FROM apply_threshold
GROUP BY run_id, split, paciente_id
