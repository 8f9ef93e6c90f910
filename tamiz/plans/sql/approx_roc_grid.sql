-- uses: curve_points
SELECT
    run_id, modelo, fpr_pct, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
    max(tp / positives) AS tpr
FROM (SELECT *, unnest(range(101))::INT AS fpr_pct FROM curve_points WHERE positives > 0 AND negatives > 0)
WHERE 100 * fp <= fpr_pct * negatives
GROUP BY ALL
