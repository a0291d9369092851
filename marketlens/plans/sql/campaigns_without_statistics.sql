-- Running campaigns of each account and Moscow day without an accepted statistics element for that day.
WITH running AS (
    SELECT DISTINCT e.account_id, CAST(timezone('UTC', l.captured_at) + INTERVAL 3 HOUR AS DATE) AS day,
           e.advert_id AS campaign_id
    FROM ({campaign_elements}) e
    JOIN (SELECT DISTINCT seq, captured_at FROM campaign_lists) l USING (seq)
    WHERE e.status = 9 AND e.advert_id IS NOT NULL),
reported AS (
    SELECT DISTINCT account_id, campaign_id, day FROM ({ad_poll_rows}) WHERE reason IS NULL),
collected AS (
    SELECT account_id, CAST(timezone('UTC', captured_at) + INTERVAL 3 HOUR AS DATE) AS day,
           count(DISTINCT seq) AS polls
    FROM ad_stat_polls
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    GROUP BY ALL)
SELECT r.account_id, r.day, r.campaign_id, coalesce(c.polls, 0) AS polls,
       (SELECT max(p.day) FROM reported p
        WHERE p.account_id = r.account_id AND p.campaign_id = r.campaign_id AND p.day < r.day) AS last_reported
FROM running r
LEFT JOIN collected c USING (account_id, day)
WHERE NOT EXISTS (SELECT 1 FROM reported p WHERE p.account_id = r.account_id
                  AND p.campaign_id = r.campaign_id AND p.day = r.day)
