-- Running minimum loss per run at every 100th counted step.
WITH d AS (SELECT DISTINCT * FROM training_log),
r AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, loss ASC NULLS LAST) AS rn
    FROM d
), b AS (
    SELECT run_id, epoch, step,
           min(CASE WHEN loss IS NOT NULL AND NOT isnan(loss) THEN loss END)
               OVER (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
    FROM r WHERE rn = 1
)
SELECT run_id, epoch, step, best AS best_loss FROM b WHERE step % 100 = 0 AND best IS NOT NULL
