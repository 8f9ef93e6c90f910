-- uses: test_scores
SELECT
    run_id, modelo, cell // 2 AS label, cell % 2 AS prediction,
    count(*) FILTER (outcome = cell) AS n, n / count(*) AS share
FROM (SELECT run_id, modelo, 2 * label + prediction AS outcome, unnest([0, 1, 2, 3]) AS cell FROM test_scores)
GROUP BY run_id, modelo, cell
