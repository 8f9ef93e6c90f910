-- uses: cohort_numbers
SELECT variable, CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS r
FROM cohort_numbers
WHERE variable != 'cancer'
GROUP BY variable
