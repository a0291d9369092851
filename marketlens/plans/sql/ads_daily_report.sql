-- Dashboard totals per account and day over the campaigns with kept polls.
WITH poll_rows AS ({ad_poll_rows}),
kept AS (
    SELECT * FROM poll_rows WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, api_received_at
                               ORDER BY seq, element_no) = 1),
last_kept AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, day
                               ORDER BY seq DESC, element_no DESC) = 1)
SELECT account_id, day, count(DISTINCT campaign_id) AS campaigns,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(spent) AS DECIMAL(18,2)) AS spent, CAST(sum(baskets) AS BIGINT) AS baskets,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM last_kept
GROUP BY account_id, day
