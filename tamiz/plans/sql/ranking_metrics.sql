-- uses: apply_threshold
-- The ROC area is the Mann-Whitney statistic of the positives' mean ranks.
SELECT
    run_id, modelo, split, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc_roc,
    avg(precision_here) FILTER (label = 1) AS avg_prec
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(label) OVER falling AS precision_here
    FROM apply_threshold
    WINDOW
        rising AS (PARTITION BY run_id, modelo, split ORDER BY score),
        falling AS (PARTITION BY run_id, modelo, split ORDER BY score DESC)
)
GROUP BY run_id, modelo, split
