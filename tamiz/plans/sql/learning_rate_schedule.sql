-- uses: logged_losses
WITH RECURSIVE replay AS (
    SELECT
        run_id, 0::BIGINT AS step, NULL::INT AS epoch, NULL::DOUBLE AS rate, 1e-3 AS next_rate, 0 AS flat_epochs,
        'Infinity'::DOUBLE AS best
    FROM (SELECT DISTINCT run_id FROM historial)
    UNION ALL
    SELECT
        now.run_id, now.step, now.epoch, next_rate,
        if(loss < best * 0.9999 OR flat_epochs < 6, next_rate, greatest(next_rate / 2, 1e-6)),
        if(loss < best * 0.9999 OR flat_epochs = 6, 0, flat_epochs + 1),
        if(loss < best * 0.9999, loss, best)
    FROM replay JOIN logged_losses AS now ON now.run_id = replay.run_id AND now.step = replay.step + 1
)
SELECT run_id, epoch, rate, next_rate, flat_epochs FROM replay WHERE step > 0
