-- uses: saved_tree_importance, known_effects
SELECT count(importance)::INT AS features_used, CASE WHEN min(a) < max(a) THEN corr(a, b) END AS rho
FROM (
    SELECT importance, rank() OVER learned + count(*) OVER learned AS a, rank() OVER known + count(*) OVER known AS b
    FROM known_effects LEFT JOIN saved_tree_importance USING (feature)
    WINDOW learned AS (ORDER BY coalesce(importance, 0)), known AS (ORDER BY effect)
)
