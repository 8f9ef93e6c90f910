-- uses: build_feature_table, dictionary
WITH RECURSIVE tree_nodes AS MATERIALIZED (
    SELECT tree_id, modelo, (generate_subscripts(nodes, 1) - 1)::INT AS node, unnest(nodes, recursive := true)
    FROM arboles
), inputs AS MATERIALIZED (
    -- An indicator that is 0 has no row.
    SELECT
        paciente_id, if(kind = 'text', variable || '_' || cell, variable) AS feature,
        CASE kind WHEN 'text' THEN 1 WHEN 'ordinal' THEN list_position(levels, cell) - 1 ELSE cell::DOUBLE END AS x
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM build_feature_table)
        ON COLUMNS(* EXCLUDE (paciente_id)) INTO NAME variable VALUE cell)
    LEFT JOIN dictionary USING (variable)
), walk AS (
    SELECT paciente_id, unnest((SELECT list(tree_id) FROM arboles)) AS tree_id, 0 AS node FROM build_feature_table
    UNION ALL
    SELECT paciente_id, tree_id, if(coalesce(x, 0) <= threshold, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN inputs USING (paciente_id, feature)
    WHERE feature IS NOT NULL
)
SELECT
    paciente_id, modelo, if(modelo = 'forest', avg(value), 1 / (1 + exp(-sum(value)))) AS score, score >= 0.5 AS flagged
FROM walk JOIN tree_nodes USING (tree_id, node)
WHERE feature IS NULL
GROUP BY paciente_id, modelo
