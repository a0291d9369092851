-- Per account and Moscow day with readable polls (status 200, JSON array body): distinct
-- polls, hours covered, and the hours 0-23 without a readable poll.
WITH readable AS (
    SELECT account_id, seq,
           date_trunc('second', timezone('UTC', captured_at) + INTERVAL 3 HOUR) AS t
    FROM ad_stat_polls
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
days AS (
    SELECT account_id, CAST(t AS DATE) AS day, count(DISTINCT seq) AS polls,
           list(DISTINCT CAST(hour(t) AS INTEGER)) AS hours
    FROM readable
    GROUP BY account_id, CAST(t AS DATE))
SELECT account_id, day, polls, CAST(len(hours) AS INTEGER) AS hours_covered,
       list_sort(CAST(list_filter(range(0, 24), lambda h: NOT list_contains(hours, CAST(h AS INTEGER)))
                      AS INTEGER[])) AS missing_hours
FROM days
