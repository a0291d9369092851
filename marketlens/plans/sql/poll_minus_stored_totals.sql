-- Each account's newest status-200 poll minus the day's totals stored from all earlier
-- polls (the last kept counters of each campaign and day); no history passes through.
WITH newest AS (
    SELECT account_id, max(seq) AS newest FROM ad_stat_polls WHERE http_status = 200
    GROUP BY account_id),
rows AS (
    SELECT r.*, n.newest
    FROM ({ad_poll_rows}) r JOIN newest n USING (account_id)
    WHERE r.reason IS DISTINCT FROM 'null_counter'),
kept AS (
    SELECT * FROM rows WHERE seq < newest
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, api_received_at
                               ORDER BY seq, element_no) = 1),
stored AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, day
                               ORDER BY seq DESC, element_no DESC) = 1)
SELECT l.account_id, l.campaign_id, l.day, l.api_received_at,
       CAST(l.views - coalesce(s.views, 0) AS BIGINT) AS views,
       CAST(l.clicks - coalesce(s.clicks, 0) AS BIGINT) AS clicks,
       CAST(l.spent - coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent,
       CAST(l.baskets - coalesce(s.baskets, 0) AS BIGINT) AS baskets,
       CAST(l.orders - coalesce(s.orders, 0) AS BIGINT) AS orders,
       CAST(l.revenue - coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM (SELECT * FROM rows WHERE seq = newest) l
LEFT JOIN stored s
  ON s.account_id = l.account_id AND s.campaign_id = l.campaign_id AND s.day = l.day
