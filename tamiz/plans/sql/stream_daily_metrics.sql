SELECT
    run_id, modelo, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
    count(*) FILTER (label = 0 AND score < 0.5) AS tn, count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (label = 1 AND score < 0.5) AS fn, count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, avg((score - label) ** 2) AS brier
FROM (SELECT DISTINCT * FROM predicciones)
WHERE split = 'test' AND label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
GROUP BY run_id, modelo, score_day
