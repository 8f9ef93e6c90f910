-- uses: test_scores
SELECT run_id, modelo, count(*) AS n, avg((score - label) ** 2) AS brier FROM test_scores GROUP BY ALL
