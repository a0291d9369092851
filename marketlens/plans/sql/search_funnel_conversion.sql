-- Funnel ratios per SKU and report day; null where the denominator is 0 or null.
SELECT account_id, sku, day, frequency, clicks, baskets, orders,
       CASE WHEN frequency <> 0 THEN CAST(clicks AS DOUBLE) / CAST(frequency AS DOUBLE) END
           AS click_rate,
       CASE WHEN clicks <> 0 THEN CAST(baskets AS DOUBLE) / CAST(clicks AS DOUBLE) END
           AS basket_rate,
       CASE WHEN baskets <> 0 THEN CAST(orders AS DOUBLE) / CAST(baskets AS DOUBLE) END
           AS order_rate
FROM ({search_funnel_by_sku})
