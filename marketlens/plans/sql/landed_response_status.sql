-- Distinct landings and unreadable bodies per source, account, Moscow day and status.
WITH landed AS (
    SELECT 'search_responses' AS source, account_id, captured_at, http_status, seq, body
    FROM search_responses
    UNION ALL
    SELECT 'campaign_lists', account_id, captured_at, http_status, seq, body FROM campaign_lists
    UNION ALL
    SELECT 'ad_stat_polls', account_id, captured_at, http_status, seq, body FROM ad_stat_polls
    UNION ALL
    SELECT 'price_pages', account_id, captured_at, http_status, seq, body FROM price_pages),
per_seq AS (
    SELECT source, account_id,
           CAST(timezone('UTC', captured_at) + INTERVAL 3 HOUR AS DATE) AS day,
           http_status, seq, bool_or(body IS NULL OR NOT json_valid(body)) AS bad
    FROM landed
    GROUP BY ALL)
SELECT source, account_id, day, http_status, count(*) AS responses,
       count(*) FILTER (WHERE bad) AS unreadable
FROM per_seq
GROUP BY source, account_id, day, http_status
