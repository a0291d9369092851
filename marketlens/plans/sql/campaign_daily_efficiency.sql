-- Daily ratios per campaign from the day's ledger sums; null where the denominator is 0.
SELECT account_id, campaign_id, day, views, clicks, spent, baskets, orders, revenue,
       CASE WHEN views <> 0 THEN CAST(clicks AS DOUBLE) / CAST(views AS DOUBLE) END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spent AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cpc,
       CASE WHEN clicks <> 0 THEN CAST(orders AS DOUBLE) / CAST(clicks AS DOUBLE) END AS cr,
       CASE WHEN revenue <> 0 THEN CAST(spent AS DOUBLE) / CAST(revenue AS DOUBLE) END
           AS ad_cost_share
FROM ({daily_campaign_totals})
