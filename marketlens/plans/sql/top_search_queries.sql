-- The 30 phrases with the highest add-to-cart conversion per SKU and day, by position.
WITH items AS ({search_items}),
latest AS (
    SELECT * FROM items WHERE reason IS NULL AND NOT coalesce(null_open_to_cart, false)
    QUALIFY row_number() OVER (PARTITION BY account_id, sku, keyword, day
                               ORDER BY seq DESC, item_no DESC) = 1),
top AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY account_id, sku, day
                               ORDER BY open_to_cart DESC NULLS LAST, keyword) <= 30)
SELECT account_id, sku, day, keyword, open_to_cart, rank,
       CAST(row_number() OVER (PARTITION BY account_id, sku, day
                               ORDER BY rank ASC NULLS LAST, keyword) AS INTEGER) AS display_rank
FROM top
