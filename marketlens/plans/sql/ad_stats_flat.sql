-- Every statistics element as one cumulative poll row.
WITH poll_rows AS ({ad_poll_rows})
SELECT account_id, seq, element_no, campaign_id, day, api_received_at,
       views, clicks, spent, baskets, orders, revenue
FROM poll_rows
