-- uses: logged_losses
WITH RECURSIVE replay AS (
    SELECT
        run_id, unnest([12, 8]) AS patience, 0::BIGINT AS step, NULL::INT AS epoch, 0 AS waited,
        NULL::INT AS best_epoch, NULL::DOUBLE AS best
    FROM (SELECT DISTINCT run_id FROM historial)
    UNION ALL
    SELECT
        now.run_id, patience, now.step, now.epoch,
        if(loss < coalesce(best, 'Infinity'), 0, waited + 1),
        if(loss < coalesce(best, 'Infinity'), now.epoch, best_epoch),
        least(loss, best)
    FROM replay JOIN logged_losses AS now ON now.run_id = replay.run_id AND now.step = replay.step + 1
    WHERE waited < patience
)
SELECT run_id, patience, waited = patience AS stopped, epoch AS last_epoch, best_epoch, best AS best_val_loss
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY run_id, patience)
