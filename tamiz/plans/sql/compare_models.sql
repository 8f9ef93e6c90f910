-- uses: operating_points, label_alignment
SELECT
    run_id, modelo, tuned,
    row_number() OVER (
        PARTITION BY run_id
        ORDER BY round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) DESC, modelo, tuned DESC)::INT AS rank,
    * EXCLUDE (run_id, modelo, tuned)
FROM operating_points
WHERE (NOT tuned OR modelo = 'network') AND run_id IN (SELECT run_id FROM label_alignment WHERE aligned)
