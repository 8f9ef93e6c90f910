SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
FROM (SELECT DISTINCT run_id, epoch, CASE WHEN isfinite(val_loss) THEN val_loss END AS loss FROM historial)
