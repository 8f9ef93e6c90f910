-- uses: stratified_split
SELECT
    split, count(*) AS n, count(*) FILTER (cancer = 0) AS negatives, count(*) FILTER (cancer = 1) AS positives,
    100 * n / (SELECT count(*) FROM build_cohort) AS pct, 100 * positives / n AS prevalence_pct
FROM stratified_split
GROUP BY split
