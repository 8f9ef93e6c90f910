-- uses: test_scores
SELECT DISTINCT
    run_id, modelo, score AS threshold,
    sum(1 - label) OVER falling::BIGINT AS fp, sum(label) OVER falling::BIGINT AS tp,
    sum(1 - label) OVER whole AS negatives, sum(label) OVER whole AS positives
FROM test_scores
WINDOW whole AS (PARTITION BY run_id, modelo), falling AS (PARTITION BY run_id, modelo ORDER BY score DESC)
UNION ALL
SELECT run_id, modelo, NULL, 0, 0, sum(1 - label), sum(label) FROM test_scores GROUP BY run_id, modelo
