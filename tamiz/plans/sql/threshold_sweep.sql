-- uses: apply_threshold
SELECT
    run_id, modelo, threshold_pct,
    count(*) FILTER (label = 1 AND score >= threshold_pct / 100) AS tp,
    count(*) FILTER (label = 0 AND score >= threshold_pct / 100) AS fp,
    count(*) FILTER (label = 1 AND score < threshold_pct / 100) AS fn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT *, unnest(range(10, 91))::INT AS threshold_pct FROM apply_threshold WHERE split = 'val')
GROUP BY run_id, modelo, threshold_pct
