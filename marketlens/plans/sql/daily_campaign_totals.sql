-- Ledger sums per account, campaign and day: the counters of the last kept poll.
WITH poll_rows AS ({ad_poll_rows}),
kept AS (
    SELECT * FROM poll_rows WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, api_received_at
                               ORDER BY seq, element_no) = 1)
SELECT account_id, campaign_id, day, views, clicks, spent, baskets, orders, revenue
FROM kept
QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, day
                           ORDER BY seq DESC, element_no DESC) = 1
