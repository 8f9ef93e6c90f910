-- uses: label_correlations, mutual_information_binned, exclusions
SELECT
    variable, n_distinct, r AS pearson_r, mutual_info,
    CASE WHEN n_distinct <= 1 THEN 'constant' WHEN flagged THEN 'suspect' ELSE 'clear' END AS verdict,
    reason IS NOT NULL AS excluded
FROM (
    SELECT variable, count(DISTINCT x) AS n_distinct FROM cohort_numbers GROUP BY ALL
    UNION ALL SELECT variable, count(DISTINCT level) FROM cohort_levels GROUP BY ALL
)
JOIN mutual_information_binned USING (variable)
LEFT JOIN label_correlations USING (variable)
LEFT JOIN exclusions USING (variable)
