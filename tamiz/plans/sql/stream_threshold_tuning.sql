-- uses: best_threshold
SELECT run_id, modelo, n, threshold, val_f1
FROM best_threshold
JOIN (SELECT run_id, modelo, count(*) AS n FROM apply_threshold WHERE split = 'val' GROUP BY ALL) USING (run_id, modelo)
