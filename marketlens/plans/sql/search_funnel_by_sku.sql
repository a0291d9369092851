-- Daily funnel of each SKU summed over its search phrases.
WITH items AS ({search_items}),
latest AS (
    SELECT * FROM items WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, sku, keyword, day
                               ORDER BY seq DESC, item_no DESC) = 1)
SELECT account_id, sku, day, count(*) AS keywords,
       CAST(sum(frequency) AS BIGINT) AS frequency, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(baskets) AS BIGINT) AS baskets, CAST(sum(orders) AS BIGINT) AS orders
FROM latest
GROUP BY account_id, sku, day
