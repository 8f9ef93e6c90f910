-- uses: dictionary, exclusions
WITH described AS (
    SELECT DISTINCT
        variable,
        CASE WHEN variable = 'cancer' THEN 'target' WHEN reason IS NULL THEN 'included' ELSE 'excluded' END AS decision,
        reason,
        CASE
            WHEN decision != 'included' THEN NULL
            WHEN kind = 'flag' THEN 'binary'
            WHEN kind = 'text' THEN 'nominal'
            WHEN kind = 'ordinal' THEN 'ordinal'
            ELSE 'continuous'
        END AS role,
        CASE
            WHEN decision != 'included' THEN NULL
            WHEN coleccion = 'bioquimicos' THEN 'labs'
            WHEN coleccion = 'clinicos' THEN 'comorbidities'
            WHEN coleccion = 'geneticos' THEN 'mutations'
            WHEN coleccion = 'generales' THEN 'lifestyle'
            ELSE 'social'
        END AS theme,
        levels
    FROM dictionary LEFT JOIN exclusions USING (variable)
)
SELECT
    * EXCLUDE (levels), nullif(count(theme) OVER (PARTITION BY theme), 0)::INT AS theme_size, levels,
    row_number() OVER (ORDER BY decision != 'included', variable)::INT AS rank
FROM described
