-- uses: build_cohort
WITH placed AS (
    SELECT
        paciente_id, cancer, count(*) OVER () AS n, sum(cancer) OVER () AS p,
        row_number() OVER (PARTITION BY cancer ORDER BY md5('42:' || paciente_id), paciente_id) AS place
    FROM build_cohort
), quotas AS (
    SELECT
        *, ceil(n / 5) AS test_size, floor(test_size * p / n + 0.5) AS test_positives,
        ceil((n - test_size) / 5) AS val_size,
        floor(val_size * (p - test_positives) / nullif(n - test_size, 0) + 0.5) AS val_positives,
        if(cancer = 1, test_positives, test_size - test_positives) AS in_test,
        if(cancer = 1, val_positives, val_size - val_positives) AS in_val
    FROM placed
)
SELECT
    paciente_id, cancer,
    CASE WHEN place <= in_test THEN 'test' WHEN place <= in_test + in_val THEN 'val' ELSE 'train' END AS split
FROM quotas
