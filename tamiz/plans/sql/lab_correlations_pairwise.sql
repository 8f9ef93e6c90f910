WITH labs AS MATERIALIZED (
    SELECT row_id, variable, x
    FROM (SELECT row_number() OVER () AS row_id, * FROM bioquimicos)
    UNPIVOT INCLUDE NULLS (
        x FOR variable IN (glucosa, colesterol, trigliceridos, hemoglobina, leucocitos, plaquetas, creatinina))
), pairs AS (
    SELECT
        a.variable AS variable_a, b.variable AS variable_b,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN a.x END AS x,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN b.x END AS y
    FROM labs AS a JOIN labs AS b ON a.row_id = b.row_id AND a.variable < b.variable
)
SELECT variable_a, variable_b, count(x) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY variable_a, variable_b
