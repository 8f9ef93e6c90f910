WITH splits AS (
    SELECT tree_id, modelo, feature, gain, gain / sum(gain) OVER (PARTITION BY tree_id) AS share
    FROM (SELECT tree_id, modelo, unnest(nodes, recursive := true) FROM arboles)
    WHERE feature IS NOT NULL
), gains AS (
    SELECT
        feature, avg(gain) FILTER (modelo = 'boost_sampled') AS mean_gain,
        sum(share) FILTER (modelo = 'forest') / (SELECT count(DISTINCT tree_id) FROM splits WHERE modelo = 'forest')
            AS mean_share
    FROM splits
    GROUP BY feature
)
SELECT
    *, (forest + boosted) / 2 AS importance, row_number() OVER (ORDER BY forest + boosted DESC, feature)::INT AS rank,
    feature IN ('n_mutaciones', 'n_comorbilidades') AS derived
FROM (SELECT feature, coalesce(mean_share, 0) AS forest, coalesce(mean_gain / sum(mean_gain) OVER (), 0) AS boosted
    FROM gains)
