-- Every accepted search item with its report day and six funnel metrics.
WITH items AS ({search_items})
SELECT account_id, seq, item_no, sku, keyword, day, frequency, rank, clicks, baskets, orders,
       visibility_in_search
FROM items
WHERE reason IS NULL
