-- Report days whose average position differs (nulls compared as values) from the phrase's
-- previous stored day.
WITH stored AS ({search_queries}),
prev AS (
    SELECT account_id, sku, keyword, day, rank,
           lag(day) OVER w AS prev_day, lag(rank) OVER w AS prev_rank
    FROM stored
    WINDOW w AS (PARTITION BY account_id, sku, keyword ORDER BY day))
SELECT account_id, sku, keyword, day, prev_day, prev_rank, rank
FROM prev
WHERE prev_day IS NOT NULL AND rank IS DISTINCT FROM prev_rank
