-- uses: saved_tree_importance, known_effects
SELECT feature, rank, importance, coalesce(effect, 0) AS known_effect
FROM saved_tree_importance LEFT JOIN known_effects USING (feature)
WHERE rank <= 15
