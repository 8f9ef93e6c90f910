-- uses: threshold_sweep
SELECT run_id, modelo, threshold_pct / 100 AS threshold, f1 AS val_f1
FROM threshold_sweep
QUALIFY row_number() OVER (
    PARTITION BY run_id, modelo
    ORDER BY round_even(20000 * tp / greatest(2 * tp + fp + fn, 1), 0) DESC, threshold_pct) = 1
