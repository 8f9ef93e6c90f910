-- uses: test_scores, best_threshold, ranking_metrics
WITH points AS (
    SELECT DISTINCT run_id, modelo, false AS tuned, 0.5::DOUBLE AS threshold FROM test_scores
    UNION ALL SELECT run_id, modelo, true, threshold FROM best_threshold
)
SELECT
    run_id, modelo, tuned, threshold,
    count(*) FILTER (label = 0 AND score < threshold) AS tn, count(*) FILTER (label = 0 AND score >= threshold) AS fp,
    count(*) FILTER (label = 1 AND score < threshold) AS fn, count(*) FILTER (label = 1 AND score >= threshold) AS tp,
    (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, auc_roc, avg_prec
FROM test_scores JOIN points USING (run_id, modelo) JOIN ranking_metrics USING (run_id, modelo, split)
GROUP BY run_id, modelo, tuned, threshold, auc_roc, avg_prec
