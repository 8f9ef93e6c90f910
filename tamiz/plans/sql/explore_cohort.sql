-- uses: label_correlations, class_means, prevalence_by_category, mutual_information_binned
SELECT 'pearson_r' AS report, variable, '' AS level, r AS value FROM label_correlations
UNION ALL SELECT 'mean', variable, '0', mean_0 FROM class_means
UNION ALL SELECT 'mean', variable, '1', mean_1 FROM class_means
UNION ALL SELECT 'delta_pct', variable, '', delta_pct FROM class_means
UNION ALL SELECT 'prevalence', variable, level, prevalence FROM prevalence_by_category
UNION ALL SELECT 'mutual_info', variable, '', mutual_info FROM mutual_information_binned
