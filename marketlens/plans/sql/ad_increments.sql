-- Advertising ledger: the first row per account, campaign and poll second is
-- kept, then differenced against the previous kept row of its campaign and day.
WITH poll_rows AS ({ad_poll_rows}),
kept AS (
    SELECT * FROM poll_rows WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, api_received_at
                               ORDER BY seq, element_no) = 1)
SELECT account_id, campaign_id, api_received_at, day,
       CAST(views - coalesce(lag(views) OVER w, 0) AS BIGINT) AS views,
       CAST(clicks - coalesce(lag(clicks) OVER w, 0) AS BIGINT) AS clicks,
       CAST(spent - coalesce(lag(spent) OVER w, 0) AS DECIMAL(18,2)) AS spent,
       CAST(baskets - coalesce(lag(baskets) OVER w, 0) AS BIGINT) AS baskets,
       CAST(orders - coalesce(lag(orders) OVER w, 0) AS BIGINT) AS orders,
       CAST(revenue - coalesce(lag(revenue) OVER w, 0) AS DECIMAL(18,2)) AS revenue
FROM kept
WINDOW w AS (PARTITION BY account_id, campaign_id, day ORDER BY seq, element_no)
