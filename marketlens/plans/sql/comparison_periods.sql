-- Current and comparison periods of each search run from its first Moscow capture day.
WITH runs AS (
    SELECT run_id, min(account_id) AS account_id,
           CAST(min(timezone('UTC', captured_at)) + INTERVAL 3 HOUR AS DATE) AS run_day
    FROM search_responses
    GROUP BY run_id)
SELECT run_id, account_id, run_day, run_day - 1 AS current_start, run_day AS current_end,
       run_day - 3 AS past_start, run_day - 2 AS past_end
FROM runs
