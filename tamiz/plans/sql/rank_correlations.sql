-- uses: continuous_values
SELECT feature, CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rho
FROM (
    SELECT
        feature,
        rank() OVER (PARTITION BY feature ORDER BY x) + count(*) OVER (PARTITION BY feature ORDER BY x) AS a,
        rank() OVER (PARTITION BY feature ORDER BY cancer) + count(*) OVER (PARTITION BY feature ORDER BY cancer) AS b
    FROM continuous_values
)
GROUP BY feature
