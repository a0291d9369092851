-- Each account's price-check runs in start order, with comparison rows, failing rows,
-- the verdict and the previous run's id and verdict.
WITH comparison AS ({price_comparison}),
runs AS (
    SELECT run_id, min(account_id) AS account_id, min(captured_at) AS started_at
    FROM price_pages GROUP BY run_id),
outcome AS (
    SELECT run_id, count(*) AS rows,
           count(*) FILTER (WHERE NOT (equal_min_price AND equal_price)) AS failing
    FROM comparison GROUP BY run_id),
joined AS (
    SELECT r.account_id, r.run_id, timezone('UTC', r.started_at) AS started_at,
           coalesce(o.rows, 0) AS rows, coalesce(o.failing, 0) AS failing
    FROM runs r LEFT JOIN outcome o USING (run_id))
SELECT account_id, run_id, started_at, rows, failing, failing = 0 AS verdict,
       lag(run_id) OVER w AS previous_run_id, lag(failing = 0) OVER w AS previous_verdict
FROM joined
WINDOW w AS (PARTITION BY account_id ORDER BY started_at, run_id)
